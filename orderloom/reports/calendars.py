"""Generate a calendar for each shop, beginning at its start date."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.values import sql_string_literal
from orderloom.settings import EXTRACTED_AT
from orderloom.sources.tables import load_table

_WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")

# Maps each frequency to a SQL expression that derives its dates from the ``days`` array.
FREQUENCIES = {
    "hour": "sequence(array_min(days)::timestamp_ntz, array_max(days)::timestamp_ntz, INTERVAL 1 HOUR)",
    "day": "days",
    "business_day": "filter(days, day -> weekday(day) < 5)",
    "week": "filter(days, day -> weekday(day) = 6)",
    **{
        f"W-{name}": f"filter(days, day -> weekday(day) = {index})"
        for index, name in enumerate(_WEEKDAYS)
    },
    "month_start": "filter(days, day -> dayofmonth(day) = 1)",
    "month_end": "filter(days, day -> day = last_day(day))",
    "quarter_start": "filter(days, day -> day = trunc(day, 'quarter'))",
    "quarter_end": "filter(days, day -> day + 1 = trunc(day + 1, 'quarter'))",
    "year_start": "filter(days, day -> dayofyear(day) = 1)",
    "year_end": "filter(days, day -> dayofyear(day + 1) = 1)",
}

# Current and legacy pandas frequency aliases.
_ALIASES = {
    **dict.fromkeys(("h", "H"), "hour"),
    "D": "day",
    "B": "business_day",
    "W": "week",
    "MS": "month_start",
    **dict.fromkeys(("ME", "M"), "month_end"),
    "QS": "quarter_start",
    **dict.fromkeys(("QE", "Q"), "quarter_end"),
    **dict.fromkeys(("YS", "AS"), "year_start"),
    **dict.fromkeys(("YE", "Y", "A"), "year_end"),
}

DEFAULT_FREQUENCIES = ("day", "week", "month_start", "month_end")


def trading_days(end: date | None = None) -> Column:
    """Return the dates from ``start_date`` through ``end`` (default: today), or null if the start is after the end."""
    end_date = F.current_date() if end is None else F.lit(end)
    return F.when(F.col("start_date") <= end_date, F.sequence("start_date", end_date))


def build_shop_calendars(
    shops: DataFrame,
    frequencies: Sequence[str] = DEFAULT_FREQUENCIES,
    end: date | None = None,
    ascending: bool = False,
) -> DataFrame:
    """Return one row per shop, frequency and date up to ``end``.

    A frequency is a key of ``FREQUENCIES`` or its pandas alias. A numeric prefix, as in '2W', selects
    every n-th date starting from the first. ``position`` is 0 for the latest date, or the earliest if ``ascending``.
    """
    map_entries_sql = ", ".join(
        f"{sql_string_literal(name)}, {_dates_sql(name)}"
        for name in dict.fromkeys(frequencies)
    )
    return (
        shops.select("country", trading_days(end).alias("days"))
        .selectExpr("country", f"explode(map({map_entries_sql})) AS (freq, dates)")
        .select(
            "country",
            "freq",
            F.posexplode(F.sort_array("dates", ascending)).alias(
                "position", "created_dt"
            ),
        )
        .select("country", "freq", "created_dt", "position")
    )


def country_calendar(
    spark: SparkSession,
    data_dir: str,
    end: date | None = None,
    frequencies: Sequence[str] = DEFAULT_FREQUENCIES,
    ascending: bool = False,
) -> DataFrame:
    """Build each shop's calendars; defaults to daily, weekly and monthly, with the latest date first."""
    return build_shop_calendars(
        load_table(spark, data_dir, "shops"), frequencies, end, ascending
    )


def _dates_sql(frequency: str) -> str:
    step, unit = re.match(r"([1-9]\d*)?(.*)", frequency).groups()
    name = _ALIASES.get(unit, unit)
    if name not in FREQUENCIES:
        raise ValueError(
            f"unknown frequency {frequency}; choose from {list(FREQUENCIES)}"
        )
    dates_expr = f"cast({FREQUENCIES[name]} AS array<timestamp_ntz>)"
    return (
        f"filter({dates_expr}, (moment, index) -> index % {step} = 0)"
        if step
        else dates_expr
    )


# DuckDB reference queries, used only by tests to verify the code above.

COUNTRY_CALENDAR_SQL = f"""
WITH days AS (
    SELECT country, unnest(generate_series(start_date, DATE '{EXTRACTED_AT.date()}', INTERVAL 1 DAY)) AS created_dt
    FROM shops
), chosen AS (
    SELECT *, 'day' AS freq FROM days
    UNION ALL SELECT *, 'week' FROM days WHERE dayname(created_dt) = 'Sunday'
    UNION ALL SELECT *, 'month_start' FROM days WHERE day(created_dt) = 1
    UNION ALL SELECT *, 'month_end' FROM days WHERE day(created_dt + INTERVAL 1 DAY) = 1
)
SELECT country, freq, created_dt,
       CAST(row_number() OVER (PARTITION BY country, freq ORDER BY created_dt DESC) - 1 AS INTEGER) AS position
FROM chosen
"""
