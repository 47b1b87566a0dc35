"""Row-level labels derived from a single user or order record."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import labels
from tillhouse.functions.values import amount, epoch_ms
from tillhouse.operators.dedup import get_current_rows
from tillhouse.session import materialize, new_scratch_folder
from tillhouse.sources.changes import ChangeSelection
from tillhouse.sources.inputs import Inputs

# Default reference date for age calculations. A fixed date keeps results reproducible.
AGES_AS_OF = datetime.date(2025, 6, 10)

USER_CHANGES = ChangeSelection(
    "user_info",
    ("id", "name", "gender", "birthday"),
    rename={"id": "uid", "name": "uname"},
)
ORDER_CHANGES = ChangeSelection(
    "order_info",
    ("id", "user_id", "total_amount", "create_time"),
    rename={"id": "order_id"},
)


def with_age(
    df: DataFrame,
    birth_date_col: str,
    as_of: datetime.date = AGES_AS_OF,
    minor_group: str = "50",
) -> DataFrame:
    """Add ``age`` and ``age_group`` from ``birth_date_col``. Users under 18 are assigned to ``minor_group``."""
    return df.withColumn("age", labels.age(birth_date_col, as_of)).withColumn(
        "age_group", labels.age_group("age", minor_group)
    )


def label_users(
    user_changes: DataFrame, as_of: datetime.date = AGES_AS_OF, minor_group: str = "50"
) -> DataFrame:
    """Return current users with their parsed birthday and the derived age, age group, era and zodiac sign."""
    users = get_current_rows(user_changes, "uid").withColumn(
        "born", labels.parse_birth_date("birthday")
    )
    return with_age(users, "born", as_of, minor_group).withColumns(
        {
            "birthday": labels.birthday_label("birthday"),
            "era": labels.era("born"),
            "constellation": labels.zodiac_sign("born"),
        }
    )


def with_order_labels(orders: DataFrame) -> DataFrame:
    """Add ``time_period`` and ``price_range``, cast ``total_amount`` to a number, and drop ``create_time``."""
    typed_orders = orders.withColumns(
        {"total_amount": amount("total_amount"), "create_time": epoch_ms("create_time")}
    )
    labelled_orders = typed_orders.withColumns(
        {
            "time_period": labels.time_period("create_time"),
            "price_range": labels.price_range("total_amount"),
        }
    )
    return labelled_orders.drop("create_time")


def label_orders(order_changes: DataFrame) -> DataFrame:
    """Return current orders that have a non-empty ``user_id``, with their labels."""
    labelled_orders = with_order_labels(
        get_current_rows(order_changes, "order_id").filter("user_id <> ''")
    )
    return labelled_orders.selectExpr(
        "order_id", "user_id", "total_amount", "time_period", "price_range"
    )


def write_rejected_orders(labelled_orders: DataFrame, output_dir: str) -> None:
    """Write orders with a negative total, which no price band covers, to ``output_dir`` as Parquet."""
    labelled_orders.filter("total_amount < 0").write.parquet(output_dir)


def user_labels(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AGES_AS_OF
) -> DataFrame:
    """Return each user's birthday, age on ``as_of``, age group, era and zodiac sign."""
    users = label_users(
        USER_CHANGES.read(Inputs(spark, data_dir).topic("topic_db"), ["op"]), as_of
    )
    return users.selectExpr(
        "uid", "birthday", "age", "age_group", "era", "constellation"
    )


def order_labels(
    spark: SparkSession, data_dir: str, rejects_dir: str | None = None
) -> DataFrame:
    """Return each order's time of day and price band. Also write orders with a negative total to ``rejects_dir``."""
    labelled_orders = materialize(
        label_orders(
            ORDER_CHANGES.read(Inputs(spark, data_dir).topic("topic_db"), ["op"])
        )
    )
    write_rejected_orders(labelled_orders, rejects_dir or new_scratch_folder(spark))
    return labelled_orders
