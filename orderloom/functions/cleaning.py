"""Cleaning rules for the string columns of order headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# LIKE patterns for nested payload fragments that leaked into a flat column. The underscore matches any character.
JUNK_PATTERNS = {"stock": "%Default Stock%", "shipping": "%shipping_assignments%"}
JUNK_PRONE_COLUMNS = ("discount_description", "coupon_code")


def match_junk_pattern(name: str) -> Column:
    """Return the name of the first junk pattern that the column matches, or null if none does."""
    text = F.col(name)
    return F.coalesce(
        *[F.when(text.like(pattern), label) for label, pattern in JUNK_PATTERNS.items()]
    )


def nullify_junk(name: str) -> Column:
    """Replace values that match a junk pattern with null."""
    return F.when(match_junk_pattern(name).isNull(), F.col(name))


def is_registered(
    guest_flag: str = "customer_is_guest", number: Column | None = None
) -> Column:
    """Return false if the guest flag is null or 1, and true otherwise.

    For a string flag, pass its parsed numeric value as ``number``. Unparseable values count as registered.
    """
    raw_flag = F.col(guest_flag)
    return raw_flag.isNotNull() & ~(raw_flag if number is None else number).eqNullSafe(
        1
    )


def registration_status(
    guest_flag: str = "customer_is_guest", number: Column | None = None
) -> Column:
    """Return 'registered' or 'unregistered' according to ``is_registered``."""
    return F.when(is_registered(guest_flag, number), "registered").otherwise(
        "unregistered"
    )
