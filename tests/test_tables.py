import os
import random
from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import rows
from tests.metrics import measure_rows_read
from tests.shop import MIDNIGHT_MS, insert
from tillhouse.operators.dedup import latest
from tillhouse.plans.dwd.cart import CART_ADDITIONS, start_cart_additions
from tillhouse.plans.dwd.order_lines import ORDER_LINES, start_order_lines
from tillhouse.session import materialize_and_clean_up, materialize, new_scratch_folder
from tillhouse.streaming import tables
from tillhouse.streaming.pruning import (
    MAX_RANGES,
    build_key_filter,
    build_since_filter,
    compute_value_ranges,
)
from tillhouse.streaming.tables import AppendTable, KeyedTable
from tillhouse.streaming.warehouse import TableSpec

SCHEMA = "id string, version int"
LOG_TABLE = TableSpec("log", SCHEMA)
STATE_TABLE = TableSpec("state", SCHEMA, key=("id",))

get_latest_version = partial(latest, key=["id"], order=["version"])


@pytest.fixture
def frame(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


def test_append_is_idempotent_per_batch_id(warehouse, frame):
    table = warehouse.table(LOG_TABLE)
    for batch_id in (0, 1, 1):
        table.append(frame(("a", batch_id)), batch_id)
    assert rows(table.read()) == [("a", 0), ("a", 1)]


def test_failed_write_leaves_table_unchanged(warehouse, frame):
    table = warehouse.table(LOG_TABLE)
    with pytest.raises(Exception, match="out of order"):
        table.append(
            frame(("a", 1)).selectExpr("id", "raise_error('out of order') AS version"),
            0,
        )
    assert table.is_new()
    assert rows(table.append(frame(("a", 1)), 0)) == [("a", 1)]


def test_append_split_writes_remaining_tables_after_crash(warehouse, frame):
    targets = {
        name: warehouse.table(replace(LOG_TABLE, name=name))
        for name in ("done", "pending", "empty")
    }
    targets["done"].append(frame(("done", 1)), 0)
    AppendTable.append_split(
        frame(("done", 1), ("pending", 2)).selectExpr("*", "id AS target"),
        "target",
        targets,
        0,
    )
    assert [rows(table.read()) for table in targets.values()] == [
        [("done", 1)],
        [("pending", 2)],
        [],
    ]


def test_keyed_table_stores_only_changed_rows(warehouse, frame):
    table = warehouse.table(STATE_TABLE)
    table.replace(frame(("a", 1), ("b", 1), (None, 1)), 0)
    changes_df = table.merge(frame(("a", 1), (None, 2)), 1, get_latest_version)
    assert rows(changes_df) == [(None, 1, -1), (None, 2, 1)]
    assert rows(table.read()) == [("a", 1), ("b", 1), (None, 2)]
    assert rows(table.read(before=1)) == [("a", 1), ("b", 1), (None, 1)]


def test_replace_deletes_only_rows_in_scope(warehouse, frame):
    table = warehouse.table(STATE_TABLE)
    table.replace(frame(("a", 1), ("b", 1), ("c", 1)), 0)
    table.replace(
        frame(("a", 2)), 1, build_key_filter(frame(("a", 0), ("c", 0)).select("id"))
    )
    assert rows(table.read()) == [("a", 2), ("b", 1)]


def test_key_filter_is_pushed_down_to_scan(warehouse, frame):
    table = warehouse.table(STATE_TABLE)
    for batch_id in (0, 1):
        table.replace(frame(("a", batch_id), ("b", batch_id)), batch_id)
    filtered_df = table.read(build_key_filter(frame(("b", 0)).select("id")))
    scan = filtered_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert "EqualTo(id,b)" in scan.metadata().apply("PushedFilters")
    assert rows(filtered_df) == [("b", 1)]


def test_sparse_key_lookup_skips_most_of_large_table(spark, warehouse):
    table = warehouse.table(STATE_TABLE)
    table.replace(
        spark.range(0, 2_000_000, 1, 8).selectExpr(
            "left(md5(string(id)), 12) AS id", "0 AS version"
        ),
        0,
    )
    updates_df = spark.range(0, 2_000_000, 20_000).selectExpr(
        "left(md5(string(id)), 12) AS id", "1 AS version"
    )
    assert (
        measure_rows_read(spark, lambda: table.merge(updates_df, 1, get_latest_version))
        < 200_000
    )
    assert rows(table.read().groupBy("version").count()) == [(0, 1_999_900), (1, 100)]

    # New keys fall within existing pages' min/max ranges, so it takes Bloom filters to skip those pages.
    missing_key_filter = build_key_filter(updates_df.selectExpr("id || '+' AS id"))
    assert measure_rows_read(spark, table.read(missing_key_filter).count) == 0


@pytest.mark.parametrize("limit", [10_000, 2])
@pytest.mark.parametrize("key", [["name"], ["name", "day", "id"]])
def test_key_filter_matches_same_rows_with_key_lists_or_ranges(spark, limit, key):
    edge_case_names = F.lit([None, "", "it's", "\\", "${env:HOME}", "手\n🙂"])
    name_col = F.when(
        F.expr("id < 12 AND id % 2 = 0"),
        F.get(edge_case_names, F.expr("int(id div 2)")),
    )
    columns = {
        "name": F.coalesce(name_col, F.expr("string(id)")),
        "day": F.expr("date_from_unix_date(int(id))"),
    }
    stored_df = materialize(spark.range(2000).withColumns(columns))
    expected_df = stored_df.filter("id % 2 = 0")
    assert rows(build_key_filter(expected_df.select(key), limit)(stored_df)) == rows(
        expected_df
    )


@pytest.mark.parametrize("limit", [10_000, 99, 3, 0])
def test_since_filter_matches_same_rows_for_any_key_limit(spark, limit):
    stored_df = materialize(
        spark.range(3000).selectExpr(
            "string(id % 50) AS name", "id % 4 AS part", "id AS time"
        )
    )
    start_times_df = stored_df.filter("time < 100").selectExpr(
        "name", "part", "time * 37 % 11 * 300 AS since"
    )
    expected_df = (
        stored_df.join(start_times_df, ["name", "part"])
        .filter("time >= since")
        .drop("since")
    )
    assert rows(
        build_since_filter(start_times_df, "name", "part", limit=limit)(
            stored_df, "time"
        )
    ) == rows(expected_df)
    assert build_since_filter(start_times_df.filter("false"), "name", limit=limit)(
        stored_df, "time"
    ).isEmpty()


def test_compaction_reduces_files_read_without_changing_results(
    warehouse, frame, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACTED_RUNS", (2, 4))
    table = warehouse.table(STATE_TABLE)
    rng = random.Random(1)
    latest_versions = {}
    for batch_id in range(5):
        batch = [(rng.choice("abcde"), rng.randrange(100)) for _ in range(4)]
        table.merge(frame(*batch), batch_id, get_latest_version)
        for key, version in batch:
            latest_versions[key] = max(version, latest_versions.get(key, 0))
    assert rows(table.read()) == sorted(latest_versions.items())
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "0000000000",
        "0000000001-0000000005",
    }


def test_job_recovers_from_failure_between_writes(warehouse, shop, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    shop.deliver(
        "topic_db",
        insert("order_detail", MIDNIGHT_MS, id=1, order_id=7),
        insert("order_info", MIDNIGHT_MS, id=7, user_id=3),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(KeyedTable, "replace", raise_disk_full)
        warehouse.run(start_order_lines)
    assert rows(
        warehouse.run(start_order_lines).read(ORDER_LINES), "id", "user_id"
    ) == [("1", "3")]


def test_backlog_can_be_processed_one_file_per_batch(warehouse, shop):
    for cart_id in (1, 2):
        shop.deliver("topic_db", insert("cart_info", MIDNIGHT_MS, id=cart_id))
    replace(warehouse, files_per_batch=1).run(start_cart_additions)
    assert warehouse.table(CART_ADDITIONS).next_batch_id() == 3
    assert rows(warehouse.read(CART_ADDITIONS), "id") == [("1",), ("2",)]


def test_backlog_is_fully_processed_with_bytes_per_batch_limit(warehouse, shop):
    for cart_id in (1, 2):
        shop.deliver("topic_db", insert("cart_info", MIDNIGHT_MS, id=cart_id))
    replace(warehouse, bytes_per_batch=1).run(start_cart_additions)
    assert warehouse.table(CART_ADDITIONS).next_batch_id() == 3
    assert rows(warehouse.read(CART_ADDITIONS), "id") == [("1",), ("2",)]


def test_new_file_with_old_modification_time_is_read(warehouse, shop):
    warehouse.run(start_cart_additions)
    shop.deliver("topic_db", insert("cart_info", MIDNIGHT_MS, id=1))
    for file in (shop.folder / "topic_db.parquet").iterdir():
        os.utime(file, (10**9, 10**9))
    assert rows(warehouse.run(start_cart_additions).read(CART_ADDITIONS), "id") == [
        ("1",)
    ]


def test_keyed_table_read_prunes_unused_columns(warehouse, frame):
    table = warehouse.table(STATE_TABLE)
    for batch_id in (0, 1):
        table.replace(frame(("a", batch_id)), batch_id)
    ids_df = table.read().select("id")
    assert "version" not in ids_df._jdf.queryExecution().sparkPlan().toString()
    assert rows(ids_df) == [("a",)]


@pytest.mark.parametrize(
    "value", ["id * 100000", "string(id * 37)", "date_from_unix_date(int(id))"]
)
def test_key_ranges_cover_all_values_and_exclude_largest_gap(spark, value):
    keys_df = (
        spark.range(10_000, 20_300)
        .filter("id = 10000 OR id >= 20000")
        .selectExpr(f"{value} AS key")
    )
    outlier, *other_keys = sorted(row.key for row in keys_df.collect())
    ranges = compute_value_ranges(keys_df, "key", limit=100)
    assert len(ranges) <= MAX_RANGES and (outlier, outlier) in ranges
    assert all(any(low <= key <= high for low, high in ranges) for key in other_keys)


def test_keyed_table_can_be_published_as_upserts(warehouse, shop):
    sent_records = []
    fake_kafka = SimpleNamespace(
        send=lambda records: sent_records.extend(rows(records, "topic", "key"))
    )
    shop.deliver("topic_db", insert("cart_info", MIDNIGHT_MS, id=1))
    warehouse.run(
        start_cart_additions, lambda wh: wh.start_publishing(CART_ADDITIONS, fake_kafka)
    )
    assert sent_records == [
        (CART_ADDITIONS.name, f'{{"ts_ms":{MIDNIGHT_MS},"id":"1"}}')
    ]


def test_job_rejects_existing_tables_without_checkpoint(warehouse, tmp_path):
    warehouse.run(start_cart_additions)
    with pytest.raises(ValueError, match="its progress is not in"):
        replace(warehouse, progress_dir=str(tmp_path / "elsewhere")).run(
            start_cart_additions
        )


def test_materialize_and_clean_up_deletes_only_its_own_scratch_tables(spark):
    input_df, paths = materialize(spark.range(3)), {}

    def record_path(name, df):
        paths[name] = Path(df.inputFiles()[0].removeprefix("file://"))
        return df

    def inner():
        return record_path(
            "inner step", materialize(input_df.selectExpr("id + 1 AS id"))
        )

    def outer():
        return record_path(
            "outer step",
            materialize(
                record_path("inner result", materialize_and_clean_up(inner)).union(
                    input_df
                )
            ),
        )

    assert rows(record_path("result", materialize_and_clean_up(outer)), "sum(id)") == [
        (9,)
    ]
    assert [name for name, path in paths.items() if path.parent.exists()] == ["result"]
    assert input_df.count() == 3


def make_fake_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_folder_is_under_checkpoint_dir():
    assert new_scratch_folder(
        make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    ).startswith("hdfs:///shared/t")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(make_fake_cluster_session({}))
