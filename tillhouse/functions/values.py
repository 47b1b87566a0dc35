"""Parse typed values from JSON string fields. Malformed input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: str | None) -> str:
    """Quote a string as a SQL literal for use in SQL fragments, also escaping Spark's ``${...}`` substitution."""
    if value is None:
        return "NULL"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def amount(text: str) -> Column:
    """Parse a monetary amount as ``decimal(16,2)``."""
    return F.expr(f"try_cast({text} AS decimal(16,2))")


def amount_or_zero(text: str) -> Column:
    """Parse a monetary amount, defaulting to zero if it is missing or malformed."""
    return F.coalesce(amount(text), F.lit(0))


def parse_integer(text: str) -> Column:
    """Parse an integer, such as a quantity or a duration, as ``bigint``."""
    return F.expr(f"try_cast({text} AS bigint)")


def epoch_ms(text: str) -> Column:
    """Parse epoch milliseconds. Exactly 13 digits are required, which rejects timestamps in seconds."""
    return F.expr(
        rf"CASE WHEN {text} RLIKE r'\A[0-9]{{13}}\z' THEN try_cast({text} AS bigint) END"
    )


def epoch_ms_or_seconds(text: str) -> Column:
    """Parse a timestamp of up to 13 digits into epoch milliseconds, treating values below ten billion as seconds."""
    parsed = f"try_cast({text} AS bigint)"
    return F.expr(
        rf"CASE WHEN {text} RLIKE r'\A[0-9]{{1,13}}\z' THEN {parsed} * if({parsed} < 10000000000, 1000, 1) END"
    )


def total(amount_col: str) -> Column:
    """Return the exact sum of a monetary column, or zero if it has no non-null values."""
    return F.expr(f"CAST(coalesce(sum({amount_col}), 0) AS decimal(38,2))")
