"""Local date, time and window expressions over epoch milliseconds.

The shop uses UTC+8 with no daylight saving time, so these apply a fixed offset and ignore the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

UTC_OFFSET = 8 * HOUR


def local_date(ms: str) -> Column:
    """Return the local calendar date."""
    return F.expr(f"date_from_unix_date(int(({ms} + {UTC_OFFSET}) div {DAY}))")


def day_start(ms: str) -> Column:
    """Truncate the timestamp to local midnight, in epoch milliseconds."""
    return F.expr(f"{ms} - pmod({ms} + {UTC_OFFSET}, {DAY})")


def format_date(ms: str) -> Column:
    """Format the local date as ``yyyy-MM-dd``."""
    return local_date(ms).cast("string")


def format_compact_date(ms: str) -> Column:
    """Format the local date as ``yyyyMMdd``."""
    return F.replace(format_date(ms), F.lit("-"))


def time_label(ms: str) -> Column:
    """Format the local time as ``yyyy-MM-dd HH:mm:ss``."""
    return F.expr(
        f"string(timestampadd(SECOND, ({ms} + {UTC_OFFSET}) div {SECOND}, TIMESTAMP_NTZ '1970-01-01'))"
    )


def window_start(ms: str, length: int) -> Column:
    """Return the start of the epoch-aligned tumbling window of ``length`` milliseconds that contains the timestamp."""
    return F.expr(f"{ms} - pmod({ms}, {length})")


def format_window_columns(start_ms: str, length: int) -> dict[str, Column]:
    """Return formatted columns for a window's start (``stt``), end (``edt``) and start date (``cur_date``)."""
    return {
        "stt": time_label(start_ms),
        "edt": time_label(f"{start_ms} + {length}"),
        "cur_date": format_date(start_ms),
    }
