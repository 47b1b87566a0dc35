"""Code lookup table: names of statuses, payment types, ratings and refund reasons."""

from pyspark.sql import DataFrame

# Order statuses, in lifecycle order.
ORDER_PLACED = "1001"
ORDER_PAID = "1002"
ORDER_CANCELLED = "1003"
ORDER_CLOSED = "1004"
ORDER_REFUND_REQUESTED = "1005"
ORDER_REFUNDED = "1006"

# Statuses of a successful payment or refund payment, and of a completed refund request.
PAYMENT_SETTLED = "1602"
REFUND_SETTLED = "0705"


def with_code_name(
    df: DataFrame, code_col: str, codes_df: DataFrame, name_col: str, how: str = "inner"
) -> DataFrame:
    """Look up the name for ``code_col`` and add it as ``name_col``. By default, rows with unknown codes are dropped."""
    return df.join(
        codes_df.selectExpr(f"dic_code AS {code_col}", f"dic_name AS {name_col}"),
        code_col,
        how,
    )
