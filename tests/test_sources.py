import csv
import datetime
import json
from unittest.mock import MagicMock

import pytest
from pyspark.sql import SparkSession

from tests.compare import rows
from tests.shop import MIDNIGHT_MS, change, make_page_view, write_files
from tillhouse.sources.app_log import parse_page_views, parse_log_records
from tillhouse.sources.changes import UPDATE, ChangeSelection, StatusTransition
from tillhouse.sources.connectors import (
    KafkaConnector,
    from_kafka_records,
    to_upsert_records,
)
from tillhouse.sources.exports import (
    DailyCsvExport,
    read_json_messages,
    write_csv,
    write_json_messages,
)
from tillhouse.sources.folders import BatchLimit, FileSystem, sanitize_table_name
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.payloads import prefilter_messages, with_parsed_body
from tillhouse.sources.text_files import read_lines


def messages(spark, *payloads):
    texts = [
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    ]
    return spark.createDataFrame(
        list(enumerate(texts)), "msg_id bigint, payload string"
    )


def test_body_is_null_unless_payload_is_single_valid_json_object(spark):
    # These payloads are intentionally malformed.
    malformed = [
        None,
        "",
        " ",
        "17",
        "null",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1}{"a":2}',
    ]
    malformed += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"s":{"x":oops},"a":1}',
        '{"a":1},"b":2',
        '{"a":1},{"a":2}',
    ]
    malformed += [
        '{"a":1},null],"complete":true} junk',
        '{"a":1}],"x":[1',
        '{"a":true}] junk',
        '{"a":01.5}',
        '{"a":1.}',
    ]
    parsed_df = with_parsed_body(
        messages(spark, ' {"a":1}\n', "{}", *malformed),
        "a: string, s: struct<x: string>",
    )
    assert rows(parsed_df.filter("body IS NOT NULL"), "msg_id", "body.a") == [
        (0, "1"),
        (1, None),
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    parsed_df = with_parsed_body(
        messages(spark, {"s": "text", "a": 7}, {"s": [1], "a": "7"}),
        "a: string, s: struct<x: string>",
    )
    assert rows(parsed_df, "body.a", "body.s") == [("7", None), ("7", None)]


def test_string_fields_preserve_number_literals_and_null_other_types(spark):
    numbers = [
        "12.50",
        "12345678.90",
        "99999999999999.99",
        "-1E3",
        "1e999",
        "7",
        "123456789012345678901234567890",
    ]
    strings = ["12.50", "true", "{}", '":1.0,\\']
    expected = dict(zip(numbers, numbers)) | {
        json.dumps(text): text for text in strings
    }
    expected |= dict.fromkeys(["true", "false", "null", "{}", "[1.5]"])
    payloads = [
        '{"a": #, "s": {"x":#}, "m": {"x":#}, "items": [{"x": # }]}'.replace("#", raw)
        for raw in expected
    ]
    schema = "a: string, s: struct<x: string>, m: map<string, string>, items: array<struct<x: string>>"
    parsed_df = with_parsed_body(messages(spark, *payloads), schema).select(
        "msg_id", "body.*"
    )
    actual = sorted(rows(parsed_df, "msg_id", "a", "s.x", "m.x", "items[0].x"))
    assert actual == [
        (msg_id, *[text] * 4) for msg_id, text in enumerate(expected.values())
    ]


@pytest.mark.parametrize("name", ["_notes.txt", "deep/_drafts/a.txt", ".secret.txt"])
def test_read_lines_raises_on_hidden_files_spark_would_skip(spark, tmp_path, name):
    input_dir = write_files(tmp_path, {"a.txt": "seen", "_SUCCESS": "", name: "unseen"})
    assert read_lines(spark, str(input_dir), "*.csv").count() == 0
    with pytest.raises(ValueError, match=name):
        read_lines(spark, str(input_dir))


def test_array_length_is_preserved_on_element_type_mismatch(spark):
    parsed_df = with_parsed_body(
        messages(spark, {"items": [1, {"x": 2}, None, "three"]}),
        "items: array<struct<x: string>>",
    )
    assert rows(parsed_df, "body.items.x") == [([None, "2", None, None],)]


def test_filters_do_not_duplicate_json_parsing(spark):
    views_df = parse_page_views(
        messages(spark, make_page_view(MIDNIGHT_MS)), ["uid", "page_id"]
    ).filter("uid = '1' AND page_id = 'home'")
    assert (
        views_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )


def test_prefilter_handles_json_escapes_and_whitespace(spark):
    payloads = [
        '{"table" :\n "cart"}',
        '{"table":"\\u0063art"}',
        '{"t\\u0061ble":"cart"}',
        '{"table":"user"}',
    ]
    assert rows(
        prefilter_messages(messages(spark, *payloads), {"table": ["cart"]}), "msg_id"
    ) == [(0,), (1,), (2,)]


def test_prefilter_keeps_values_with_multiple_json_encodings(spark):
    assert (
        prefilter_messages(
            messages(spark, {"table": "购物车"}), {"table": ["购物车"]}
        ).count()
        == 1
    )


def test_log_records_require_device_id_and_millisecond_timestamp(spark):
    launch_event = {**make_page_view(MIDNIGHT_MS), "start": {}}
    log_df = messages(
        spark,
        make_page_view(MIDNIGHT_MS),
        launch_event,
        make_page_view(MIDNIGHT_MS // 1000),
        make_page_view(MIDNIGHT_MS, mid=""),
        make_page_view("noon"),
    )
    assert rows(parse_log_records(log_df, []), "msg_id") == [(0,), (1,)]
    assert rows(parse_page_views(log_df, []), "msg_id") == [(0,)]


def test_delete_event_reads_fields_from_before_image(spark):
    cdc_df = messages(
        spark,
        change("t", "d", MIDNIGHT_MS, before={"id": 5_000_000_000}),
        change("t", "bootstrap-insert", MIDNIGHT_MS),
    )
    assert rows(ChangeSelection("t", ["id"]).read(cdc_df, ["op"]), "op", "id") == [
        ("d", "5000000000")
    ]


def test_status_transition_requires_previous_status(spark):
    cdc_df = messages(
        spark,
        *[
            change("t", "u", MIDNIGHT_MS, {"s": 2}, before)
            for before in ({"s": "1"}, {"s": "0"}, {"id": 1})
        ],
    )
    assert (
        ChangeSelection("t", ["id"], UPDATE, StatusTransition("s", to="2"))
        .read(cdc_df)
        .count()
        == 2
    )
    assert (
        ChangeSelection("t", ["id"], UPDATE, StatusTransition("s", to="2", origin="1"))
        .read(cdc_df)
        .count()
        == 1
    )


def test_read_lines_recurses_and_applies_glob_filter(spark, tmp_path):
    write_files(
        tmp_path, {"a.txt": "one\r\ntw\ro\n", "deep/er/b.txt": "三", "a.txt.bak": "old"}
    )
    assert rows(read_lines(spark, str(tmp_path), "*.txt")) == [
        ("one",),
        ("tw\ro",),
        ("三",),
    ]


def test_json_messages_use_camel_case_and_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [("007", ' "a"\r\n🙂 '), ("", None)], "category3_id string, sku_name string"
    )
    write_json_messages(df, str(tmp_path / "topic"))
    lines = [
        line
        for part in (tmp_path / "topic").glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    assert sorted(list(json.loads(line)) for line in lines) == [
        ["category3Id"],
        ["category3Id", "skuName"],
    ]
    assert rows(read_json_messages(spark, str(tmp_path / "topic"), df.schema)) == rows(
        df
    )


def test_csv_is_readable_by_standard_parser(spark, tmp_path):
    write_csv(
        spark.createDataFrame([(' a, "b"\n',)], "name string").coalesce(1),
        str(tmp_path / "out"),
    )
    with next((tmp_path / "out").glob("part-*")).open(newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [["name"], [' a, "b"\n']]


def test_kafka_message_ids_are_unique_and_increase_within_partition(spark):
    now = datetime.datetime.now()
    kafka_df = spark.createDataFrame(
        [
            (b"m1", "手".encode(), 1, 0, now),
            (b"m1", None, 1, 1, now),
            (None, b"{}", 0, 1, now),
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    converted_rows = from_kafka_records(kafka_df).orderBy("msg_id").collect()
    assert [(row.msg_key, row.payload) for row in converted_rows] == [
        ("m1", "手"),
        (None, "{}"),
        ("m1", None),
    ]


@pytest.mark.parametrize(
    ("limit", "offsets"), [(BatchLimit(size=50_000), "100"), (BatchLimit(), None)]
)
def test_batch_limit_sets_kafka_max_offsets_per_trigger(
    spark, monkeypatch, limit, offsets
):
    monkeypatch.setattr(SparkSession, "readStream", reader := MagicMock())
    Inputs(spark, "unused", KafkaConnector("broker:9092", message_bytes=500)).stream(
        "topic_db", limit
    )
    options = reader.format.return_value.options.call_args.kwargs
    assert (options["subscribe"], options.get("maxOffsetsPerTrigger")) == (
        "topic_db",
        offsets,
    )


def test_export_overwrites_given_days_and_resumes_interrupted_version(spark, tmp_path):
    def publish(version, days, *records):
        export.replace_days(
            spark.createDataFrame(list(records), "day string, n int"), days, version
        )

    export = DailyCsvExport(spark, str(tmp_path))
    publish(0, ["a", "b", "c"], ("a", 1), ("b", 2), ("c", 3))
    publish(1, ["a"], ("a", 4))
    publish(1, ["a", "b"], ("a", 4))
    dfs_by_day = {
        day: spark.read.csv(path, "n int", header=True)
        for day, path in export.current_folders().items()
    }
    assert {day: rows(df) for day, df in dfs_by_day.items()} == {
        "a": [(4,)],
        "b": [],
        "c": [(3,)],
    }


def test_signed_changes_become_upserts_and_tombstones(spark):
    changes_df = spark.createDataFrame(
        [("a", 1, -1), ("a", 2, 1), ("b", 1, -1)], "id string, n int, sign int"
    )
    assert rows(to_upsert_records(changes_df, ["id"], "facts")) == [
        ("facts", '{"id":"a"}', '{"id":"a","n":2}'),
        ("facts", '{"id":"b"}', None),
    ]


def test_sanitize_table_name_prevents_path_traversal_and_collisions():
    names = [
        sanitize_table_name(name)
        for name in ("dim_a", "Dim_A", "dim-a", "../dim_a", "维度")
    ]
    assert names[0] == "dim_a"
    assert len(set(names)) == len(names)
    assert all(
        name.isascii() and name.isidentifier() and name.islower() for name in names
    )


def test_publish_does_not_overwrite_existing_directory(spark, tmp_path):
    write_files(tmp_path, {"staged/new": "", "target/old": ""})
    with pytest.raises(OSError):
        FileSystem(spark, str(tmp_path)).publish(
            f"{tmp_path}/staged", f"{tmp_path}/target"
        )
    assert FileSystem(spark, str(tmp_path)).names(f"{tmp_path}/target") == ["old"]
