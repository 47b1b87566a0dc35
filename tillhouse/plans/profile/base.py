"""Base profiles: a user's account details joined with the height and weight recorded at about the same time."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import HOUR
from tillhouse.functions.labels import parse_birth_date, birthday_label, decade
from tillhouse.operators.dedup import ARRIVAL_ORDER, earliest
from tillhouse.operators.joins import Reach, interval_join
from tillhouse.plans.profile.labels import AGES_AS_OF, with_age
from tillhouse.sources.changes import NOT_DELETE, ChangeSelection
from tillhouse.streaming.feeds import ChangeSource, raw_changes
from tillhouse.streaming.late_join import JoinSide, start_late_join
from tillhouse.streaming.warehouse import TableSpec, Warehouse

SUPPLEMENT_JOIN_RANGE = Reach.within(HOUR)
PROFILE_KEY = ("uid", "ts_ms")

_MEASUREMENTS = ("height", "unit_height", "weight", "unit_weight")

ACCOUNTS = ChangeSelection(
    "user_info",
    (
        "id",
        "name",
        "gender",
        "user_level",
        "login_name",
        "phone_num",
        "email",
        "birthday",
    ),
    NOT_DELETE,
    rename={"id": "uid", "name": "uname"},
)
SUPPLEMENTS = ChangeSelection("user_info_sup_msg", ("uid", *_MEASUREMENTS), NOT_DELETE)

BASE_PROFILES = TableSpec(
    "profile_base",
    "uid string, ts_ms bigint, sup_ts_ms bigint, uname string, gender string, user_level string, login_name string,"
    " phone_num string, email string, birthday string, decade int, height string, unit_height string, weight string,"
    " unit_weight string",
    key=(*PROFILE_KEY, "sup_ts_ms"),
    file_format="json",
)


def base_profiles(accounts: DataFrame, supplements: DataFrame) -> DataFrame:
    """Deduplicate both inputs and join each account change to the same user's supplements within an hour of it."""
    users = earliest(accounts, PROFILE_KEY, ARRIVAL_ORDER).withColumn(
        "born", parse_birth_date("birthday")
    )
    labeled_users = users.withColumns(
        {"birthday": birthday_label("birthday"), "decade": decade("born")}
    )
    joined = interval_join(
        labeled_users,
        earliest(supplements, PROFILE_KEY, ARRIVAL_ORDER),
        ["uid"],
        SUPPLEMENT_JOIN_RANGE,
        "supplement",
    )
    return joined.selectExpr(
        "* EXCEPT (supplement, born, msg_id)",
        "supplement.ts_ms AS sup_ts_ms",
        *[f"supplement.{name}" for name in _MEASUREMENTS],
    )


def profile_birthdays(profiles: DataFrame) -> DataFrame:
    """Select only the profile columns that scoring may access, excluding names and contact details."""
    return profiles.selectExpr(*PROFILE_KEY, "birthday")


def get_profile_age_groups(
    birthdays: DataFrame, as_of: datetime.date = AGES_AS_OF
) -> DataFrame:
    """Return each distinct profile with the ``age_group`` derived from its declared birthday."""
    return with_age(
        birthdays.distinct(), "try_cast(birthday AS date)", as_of
    ).selectExpr(*PROFILE_KEY, "age_group")


def start_base_profiles(
    warehouse: Warehouse, source: ChangeSource = raw_changes
) -> StreamingQuery:
    """Start the stream that maintains the base profile topic."""
    changes = source(warehouse, [ACCOUNTS, SUPPLEMENTS])
    return start_late_join(
        warehouse,
        BASE_PROFILES,
        base_profiles,
        JoinSide(changes, on=PROFILE_KEY, rows=ACCOUNTS.rows),
        JoinSide(
            changes, on=["uid"], rows=SUPPLEMENTS.rows, reach=SUPPLEMENT_JOIN_RANGE
        ),
    )


def user_base_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user's base profile."""
    return (
        Warehouse.scratch(spark, data_dir).run(start_base_profiles).read(BASE_PROFILES)
    )
