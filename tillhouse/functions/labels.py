"""Profile labels derived from birthdays, times of day, prices and age scores."""

import datetime
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.clock import DAY, HOUR, UTC_OFFSET
from tillhouse.functions.values import literal

UNKNOWN = "未知"
PRE_1950S_LABEL = "早于50年代"
ERA_SUFFIX = "年代"
INVALID_DATE = "invalid_date"

# Age bands used for behaviour scoring, as (minimum age, label).
AGE_BAND_STARTS = (
    (18, "18-24"),
    (25, "25-29"),
    (30, "30-34"),
    (35, "35-39"),
    (40, "40-49"),
    (50, "50"),
)
AGE_BANDS = tuple(band for _, band in AGE_BAND_STARTS)

# Zodiac signs as (start date, label), with the date encoded as month * 100 + day.
ZODIAC_STARTS = (
    (101, "摩羯座"),
    (120, "水瓶座"),
    (219, "双鱼座"),
    (321, "白羊座"),
    (420, "金牛座"),
    (521, "双子座"),
    (622, "巨蟹座"),
    (723, "狮子座"),
    (823, "处女座"),
    (923, "天秤座"),
    (1024, "天蝎座"),
    (1123, "射手座"),
    (1222, "摩羯座"),
)

# Time-of-day periods as (start hour, label): pre-dawn, early morning, morning, noon, afternoon, evening, night.
TIME_PERIOD_STARTS = (
    (0, "凌晨"),
    (5, "早晨"),
    (8, "上午"),
    (12, "中午"),
    (14, "下午"),
    (18, "晚上"),
    (21, "夜间"),
)

# Age bands inferred from the total score, as (minimum score, label).
SCORED_BAND_STARTS = (
    (Decimal("0.26"), "50+"),
    (Decimal("0.365"), "40-49"),
    (Decimal("0.47"), "35-39"),
    (Decimal("0.585"), "30-34"),
    (Decimal("0.69"), "25-29"),
    (Decimal("0.75"), "18-24"),
)


def _bucketize(
    value: str, buckets: Sequence[tuple[int | Decimal, str]], below: str | None = None
) -> Column:
    """Return the label of the last bucket with a lower bound <= ``value``, else ``below``. Null stays null."""
    cases = [
        f"WHEN {value} >= {lower_bound} THEN {literal(label)}"
        for lower_bound, label in reversed(buckets)
    ]
    return F.expr(
        f"CASE {' '.join(cases)} WHEN {value} IS NOT NULL THEN {literal(below)} END"
    )


def parse_birth_date(epoch_days: str) -> Column:
    """Parse a birthday stored as days since 1970 (up to five digits) into a date, or null if malformed."""
    is_valid = rf"{epoch_days} RLIKE r'\A-?[0-9]{{1,5}}\z'"
    return F.expr(
        f"CASE WHEN {is_valid} THEN date_from_unix_date(try_cast({epoch_days} AS int)) END"
    )


def birthday_label(epoch_days: str) -> Column:
    """Format a birthday as ``yyyy-MM-dd``, or return ``invalid_date`` if it is non-null but malformed."""
    return F.when(
        F.isnotnull(epoch_days),
        F.coalesce(parse_birth_date(epoch_days).cast("string"), F.lit(INVALID_DATE)),
    )


def decade(date: str) -> Column:
    """Return the year rounded down to a multiple of ten."""
    return F.expr(f"year({date}) - pmod(year({date}), 10)")


def age(born: str, as_of: datetime.date) -> Column:
    """Return the age in full years on ``as_of``, or null if born later.

    A leap-day birthday counts as 1 March in non-leap years.
    """
    is_before_birthday = (
        f"month({born}) * 100 + day({born}) > {as_of.month * 100 + as_of.day}"
    )
    return F.expr(
        f"CASE WHEN {born} <= DATE '{as_of}' THEN {as_of.year} - year({born}) - int({is_before_birthday}) END"
    )


def age_group(years: str, minors: str = "50") -> Column:
    """Return the age band. The scoring weights have no band for minors, so they default to the last, catch-all band."""
    return F.coalesce(_bucketize(years, AGE_BAND_STARTS, below=minors), F.lit(UNKNOWN))


def era(born: str) -> Column:
    """Return the birth decade label, such as ``90年代`` for the 1990s."""
    return F.expr(f"""CASE WHEN {born} IS NULL THEN '{UNKNOWN}'
                 WHEN year({born}) < 1950 THEN '{PRE_1950S_LABEL}'
                 ELSE concat(pmod(year({born}), 100) div 10, '0{ERA_SUFFIX}') END""")


def zodiac_sign(born: str) -> Column:
    """Return the zodiac sign for a birth date."""
    return _bucketize(f"month({born}) * 100 + day({born})", ZODIAC_STARTS)


def time_period(epoch_ms: str) -> Column:
    """Return the local time-of-day period for a timestamp in epoch milliseconds."""
    return _bucketize(
        f"pmod({epoch_ms} + {UTC_OFFSET}, {DAY}) div {HOUR}", TIME_PERIOD_STARTS
    )


def price_range(total: str) -> Column:
    """Label a total as ``low`` (below 1000), ``mid`` (1000 to 4000 inclusive) or ``high``; null if negative."""
    return F.expr(
        f"CASE WHEN {total} > 4000 THEN 'high' WHEN {total} >= 1000 THEN 'mid' WHEN {total} >= 0 THEN 'low' END"
    )


def scored_age_band(score: str) -> Column:
    """Return the age band inferred from a total behaviour score."""
    return _bucketize(score, SCORED_BAND_STARTS, below="0-17")
