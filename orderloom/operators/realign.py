"""Realign records in which an unquoted separator shifted values into the wrong columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.delimited import SEPARATOR
from orderloom.schema import AMOUNT_COLUMNS

# Expected value pattern for each group of columns. Unlisted columns hold free text.
_COLUMNS_BY_PATTERN = {
    r"\d[\d-]*": ("increment_id",),
    r"\d[\d.-]+ [\d:]+": ("created_at", "updated_at"),
    r"[A-Z]{3}": ("global_currency_code",),
    r"[^@]+@[^@~]+": ("customer_email",),
    r"-?\d+([.,]\d+)?": ("customer_id", "customer_is_guest", *AMOUNT_COLUMNS),
    r"\w+": ("loyalty_card",),
    r"[a-z][a-z_]*": (
        "state",
        "status",
        "payment_method",
        "shipping_method",
        "order_type",
    ),
    r"\{(?!.*~\{['}]).*\}": ("billing_address", "extension_attributes", "payment"),
    r"\[.*\]": ("items",),
}
_FREE_TEXT_PATTERN = r"(?!(.*~)?\[?\{').*"

# A leading or trailing separator or space suggests the value was merged or split in the wrong place.
_UNTRIMMED_PATTERN = rf"^[ {SEPARATOR}]|[ {SEPARATOR}]\z"

# Large enough that one pattern mismatch outweighs all penalties for untrimmed values.
_MISMATCH_COST = 1000

# Placeholder (prefix, suffix) pairs for columns that may contain a separator but aren't free text.
_COLUMNS_BY_PLACEHOLDERS = {
    ("{", "}"): ("billing_address", "extension_attributes", "payment"),
    ("[", "]"): ("items",),
    ("x", "x@x"): ("customer_email",),
}


def misfits(name: Column, value: Column) -> Column:
    """Return a predicate for non-empty values that don't match the expected pattern of column ``name``."""
    is_valid = F.when(value == "", True)
    for pattern, columns in _COLUMNS_BY_PATTERN.items():
        is_valid = is_valid.when(name.isin(*columns), value.rlike(rf"(?s)^{pattern}\z"))
    return ~is_valid.otherwise(value.rlike(rf"(?s)^{_FREE_TEXT_PATTERN}"))


def count_pattern_mismatches(fields_column: str = "fields") -> Column:
    """Count the values in a record that don't match their column's expected pattern."""
    return F.size(
        F.filter(
            F.zip_with("names", fields_column, misfits), lambda is_mismatch: is_mismatch
        )
    )


def realign_fields(records: DataFrame) -> DataFrame:
    """Merge adjacent ``fields`` in records that have more fields than header ``names``.

    Of all alignments that map each column to one or more consecutive fields, the one with the fewest
    pattern mismatches is chosen. A single dynamic programming pass keeps the lowest-cost alignment per
    state, so the work is linear in the number of fields. No text is lost, and other records are unchanged.
    """
    n_fields = F.size("fields")
    n_columns = F.size("names")

    def advance_alignments(ways: Column, pos: Column) -> Column:
        def is_feasible(alignment: Column) -> Column:
            columns_left = n_columns - F.size(alignment["ends"])
            fields_left = n_fields - pos
            return columns_left.between(F.least(fields_left, F.lit(1)), fields_left)

        candidates = F.transform(
            ways,
            lambda x: F.array(
                _extend_alignment(x, pos, True), _extend_alignment(x, pos, False)
            ),
        )
        ranked = F.sort_array(F.filter(F.flatten(candidates), is_feasible))
        return F.transform(F.array(ranked), _deduplicate_by_state)[0]

    def merge_fields(ways: Column) -> Column:
        ends = ways[0]["ends"]
        starts = F.array_prepend(F.slice(ends, 1, n_columns - 1), 0)
        return F.zip_with(
            starts,
            ends,
            lambda a, b: F.array_join(F.slice("fields", a + 1, b - a), SEPARATOR),
        )

    initial_alignments = F.array(
        _make_alignment(F.lit(0), F.lit(0).cast("bigint"), F.array().cast("array<int>"))
    )
    realigned = F.aggregate(
        F.sequence(F.lit(1), n_fields),
        initial_alignments,
        advance_alignments,
        merge_fields,
    )
    return records.withColumn(
        "fields", F.when(n_fields > n_columns, realigned).otherwise(F.col("fields"))
    )


def _extend_alignment(alignment: Column, pos: Column, is_last: bool) -> Column:
    """Append the field at 1-based ``pos`` to the alignment's current column, completing it if ``is_last``.

    A partial value is validated with placeholders for the parts before and after it.
    """
    name = F.get("names", F.size(alignment["ends"]))
    is_continuation = alignment["state"] % 2 == 1
    prefix = F.when(is_continuation, _get_placeholder(name, 0))
    value = F.concat_ws(
        SEPARATOR,
        prefix,
        F.element_at("fields", pos),
        *([] if is_last else [_get_placeholder(name, 1)]),
    )
    cost = (
        alignment["cost"]
        + misfits(name, value).cast("int") * _MISMATCH_COST
        + value.rlike(_UNTRIMMED_PATTERN).cast("int")
    )
    state = 2 * F.size(alignment["ends"]) + (2 if is_last else 1)
    return _make_alignment(
        state,
        cost,
        F.array_append(alignment["ends"], pos) if is_last else alignment["ends"],
    )


def _get_placeholder(name: Column, side: int) -> Column:
    return F.coalesce(
        *[
            F.when(name.isin(*columns), pair[side])
            for pair, columns in _COLUMNS_BY_PLACEHOLDERS.items()
        ],
        F.lit("x"),
    )


def _deduplicate_by_state(ways: Column) -> Column:
    return F.filter(
        ways,
        lambda alignment, index: ~alignment["state"].eqNullSafe(
            F.get(ways, index - 1)["state"]
        ),
    )


def _make_alignment(state: Column, cost: Column, ends: Column) -> Column:
    """Build an alignment struct.

    ``ends`` holds the position of each completed column's last field. ``state`` is twice the number
    of completed columns, plus one if a column is in progress.
    """
    return F.struct(state.alias("state"), cost.alias("cost"), ends.alias("ends"))
