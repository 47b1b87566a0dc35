import datetime
import hashlib
from decimal import Decimal

import pytest

from tillhouse.functions import clock, labels, text, values


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a function to a column ``x`` of the given type and maps each input to its result."""

    def apply(column_fn, column_type, inputs):
        df = spark.createDataFrame([(value,) for value in inputs], f"x {column_type}")
        return dict(df.select("x", column_fn("x")).collect())

    return apply


def test_epoch_ms_requires_exactly_thirteen_digits(evaluate):
    expected = {
        "1748707200000": 1748707200000,
        "1748707200": None,
        "1748707200000\n": None,
        "noon": None,
        None: None,
    }
    assert evaluate(values.epoch_ms, "string", expected) == expected


def test_short_timestamps_are_parsed_as_seconds(evaluate):
    expected = {
        "9999999999": 9999999999000,
        "10000000000": 10000000000,
        "0": 0,
        "-1": None,
        "1" * 14: None,
    }
    assert evaluate(values.epoch_ms_or_seconds, "string", expected) == expected


def test_invalid_amounts_are_null(evaluate):
    expected = {
        "12.5": Decimal("12.50"),
        "-3": Decimal("-3.00"),
        "": None,
        "n/a": None,
        "1" * 15: None,
    }
    assert evaluate(values.amount, "string", expected) == expected


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash", "\\'; DROP", "${env:HOME}", "手机\n", None]
)
def test_literals_round_trip_through_sql(spark, value):
    assert spark.sql(f"SELECT {values.literal(value)}").first()[0] == value


def test_window_labels_use_shop_time_zone(spark):
    event_df = spark.range(1).select(
        clock.window_start("1744817474280", 10 * clock.SECOND).alias("start")
    )
    labelled_df = event_df.withColumns(
        clock.format_window_columns("start", 10 * clock.SECOND)
    ).drop("start")
    assert tuple(labelled_df.first()) == (
        "2025-04-16 23:31:10",
        "2025-04-16 23:31:20",
        "2025-04-16",
    )


def test_time_label_ignores_session_time_zone_dst_gap(evaluate):
    dst_gap_ms = (
        int(datetime.datetime.fromisoformat("2025-03-09 02:30:00+08:00").timestamp())
        * 1000
    )
    assert evaluate(clock.time_label, "bigint", [dst_gap_ms]) == {
        dst_gap_ms: "2025-03-09 02:30:00"
    }


def test_birthday_label_formats_epoch_days(evaluate):
    expected = {
        "5025": "1983-10-05",
        "-1": "1969-12-31",
        "123456": "invalid_date",
        "": "invalid_date",
        None: None,
    }
    assert evaluate(labels.birthday_label, "string", expected) == expected


def test_age_counts_full_years(evaluate):
    date = datetime.date
    expected = {
        date(2004, 2, 28): 18,
        date(2004, 2, 29): 17,
        date(2022, 2, 28): 0,
        date(2022, 3, 1): None,
    }
    assert (
        evaluate(
            lambda birth_date: labels.age(birth_date, date(2022, 2, 28)),
            "date",
            expected,
        )
        == expected
    )


def test_age_groups(evaluate):
    expected = {
        17: "50",
        18: "18-24",
        24: "18-24",
        25: "25-29",
        49: "40-49",
        50: "50",
        None: "未知",
    }
    assert evaluate(labels.age_group, "int", expected) == expected
    assert evaluate(lambda age: labels.age_group(age, minors="0-17"), "int", [17]) == {
        17: "0-17"
    }


def test_birth_decades_and_zodiac_signs(evaluate):
    birth_dates = [
        datetime.date(2002, 11, 8),
        datetime.date(1996, 1, 19),
        datetime.date(1949, 1, 20),
        None,
    ]
    assert list(evaluate(labels.era, "date", birth_dates).values()) == [
        "00年代",
        "90年代",
        "早于50年代",
        "未知",
    ]
    assert list(evaluate(labels.zodiac_sign, "date", birth_dates).values()) == [
        "天蝎座",
        "摩羯座",
        "水瓶座",
        None,
    ]


def test_price_ranges(evaluate):
    boundary_cases = {
        "-0.01": None,
        "0": "low",
        "999.99": "low",
        "1000": "mid",
        "4000": "mid",
        "4000.01": "high",
    }
    expected = {Decimal(price): label for price, label in boundary_cases.items()}
    assert evaluate(labels.price_range, "decimal(16,2)", expected) == expected


def test_age_band_score_thresholds_are_inclusive(evaluate):
    boundary_cases = {
        "0.259": "0-17",
        "0.26": "50+",
        "0.364": "50+",
        "0.365": "40-49",
        "0.585": "30-34",
        "0.75": "18-24",
    }
    expected = {Decimal(score): band for score, band in boundary_cases.items()}
    assert evaluate(labels.scored_age_band, "decimal(5,3)", expected) == expected


def test_character_whitelist(evaluate):
    expected = {
        "a1汉": True,
        text.ALLOWED_PUNCTUATION: True,
        "a" * 50_000: True,
        None: None,
    }
    expected |= dict.fromkeys(
        ["", "a b", "ok\n", "a.b", "a,b", "a\\b", "é", "🙂"], False
    )
    assert evaluate(text.has_only_allowed_characters, "string", expected) == expected


def test_strip_preserves_inner_whitespace(evaluate):
    expected = {"\t a  b　 ": "a  b", " 　": "", "a": "a"}
    assert evaluate(text.strip_white_space, "string", expected) == expected


def test_hash_buckets(evaluate):
    expected = {
        key: f"{int(hashlib.md5(key.encode()).hexdigest()[-3:], 16) % 7:04d}"
        for key in ("a", "A", "设备")
    }
    expected["HOT"] = "9001"
    assert (
        evaluate(
            lambda key: text.hash_bucket(key, 7, {"hot": "9001"}), "string", expected
        )
        == expected
    )
