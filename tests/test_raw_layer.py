import json
import random
from collections import Counter
from functools import partial
from pathlib import Path

import pytest

from tests.compare import rows, run_sql
from tests.shop import MIDNIGHT_MS, change, insert, make_page_view
from tillhouse.plans.expected import build_expected_sql
from tillhouse.plans.ods import archive, buckets, dedup, ingest, replicas
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.warehouse import Warehouse

DELETE_EVENT = change("order_info", "d", MIDNIGHT_MS, before={"id": 1})


@pytest.mark.parametrize(
    ("keep_all", "kept"), [(False, [(1,)]), (True, [(1,), (2,), (3,), (4,)])]
)
def test_ingest_filters_messages_unless_keep_all_is_set(
    warehouse, shop, keep_all, kept
):
    shop.deliver(
        "topic_db", insert("order_info", MIDNIGHT_MS), DELETE_EVENT, None, "ping"
    )
    warehouse.run(partial(ingest.start_ingest, keep_all=keep_all))
    assert rows(ingest.read_raw_topic(warehouse), "msg_id") == kept


def test_validation_quarantines_invalid_messages_with_payload(
    spark, warehouse, shop, tmp_path
):
    missing_timestamp = json.dumps(insert("t", None, id=1))
    missing_row_image = json.dumps(insert("t", MIDNIGHT_MS))
    shop.deliver(
        "topic_db", "ping", missing_timestamp, missing_row_image, DELETE_EVENT, None
    )
    ingest.validate_changes(
        warehouse.inputs.topic("topic_db"), str(tmp_path / "verdicts")
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "verdicts" / "quarantined=true"))
    expected = [
        (1, "unreadable", "ping"),
        (2, "incomplete", missing_timestamp),
        (3, "no_image", missing_row_image),
    ]
    assert rows(quarantine_df, "msg_id", "verdict", "payload") == expected


def test_product_snapshot_is_loaded_only_once(warehouse, shop):
    shop.deliver("topic_db", change("sku_info", "d", MIDNIGHT_MS, before={"id": 1}))
    warehouse.run(replicas.start_product_replica)
    shop.deliver(
        "topic_db",
        insert("sku_info", MIDNIGHT_MS - 1, id=1, sku_name="older than the delete"),
    )
    products_df = warehouse.run(replicas.start_product_replica).read(replicas.PRODUCTS)
    assert rows(products_df, "id") == [(str(sku_id),) for sku_id in range(2, 7)]


def test_archive_partitions_by_day_and_preserves_payloads(warehouse, shop):
    epoch_seconds_payload = f'{{"ts":\n{MIDNIGHT_MS // 1000}}} '
    previous_day_payload = json.dumps({"ts": MIDNIGHT_MS - 1})
    shop.deliver("topic_log", epoch_seconds_payload, previous_day_payload, "", None)
    archive_df = archive.read_archive(warehouse.run(archive.start_log_archive))
    assert rows(archive_df, "day", "payload") == [
        ("20250531", previous_day_payload),
        ("20250601", epoch_seconds_payload),
        ("error_bucket", ""),
    ]


def test_archive_splits_large_partition_by_max_file_size(warehouse, shop):
    rng, max_file_bytes = random.Random(1), 200_000
    for _ in range(12):
        shop.deliver(
            "topic_log",
            *[
                {"ts": MIDNIGHT_MS, "noise": rng.randbytes(500).hex()}
                for _ in range(100)
            ],
        )
    warehouse.run(partial(archive.start_log_archive, max_file_bytes=max_file_bytes))
    file_sizes = [
        file.stat().st_size
        for file in Path(warehouse.path(archive.ARCHIVE)).glob("day=*/*.parquet")
    ]
    assert max(file_sizes) < max_file_bytes < sum(file_sizes)


def test_bucket_count_and_hot_key_overrides_are_configurable(spark, tmp_path):
    keys_df = spark.createDataFrame(
        [(f"m{n}",) for n in range(40)] + [("Busy",), ("busy",), (None,)],
        "msg_key string",
    )
    counts_df = buckets.write_device_buckets(
        keys_df, str(tmp_path / "out"), buckets=2, overrides={"busy": "7000"}
    )
    assert sorted(
        bucket_dir.name for bucket_dir in (tmp_path / "out").glob("bucket=*")
    ) == [
        "bucket=0000",
        "bucket=0001",
        "bucket=7000",
    ]
    assert rows(counts_df.filter("bucket = '7000'")) == [("7000", 2, 2)]


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 300 IN (1, 2, 4) THEN 'one percent'
                  WHEN id % 300 = 5 THEN 'warm' ELSE string(id) END"""
    hot_keys_df = buckets.find_hot_keys(
        spark.range(300_000).selectExpr("'user' AS kind", f"{key_expr} AS key_value")
    )
    estimates = {row.key_value: row.estimated_count for row in hot_keys_df.collect()}
    assert estimates == pytest.approx({"third": 100_000, "one percent": 3_000}, abs=300)


def test_hot_key_estimates_are_within_error_bounds_on_sample_data(spark, test_data):
    _, exact_counts = run_sql(build_expected_sql("key_counts"), test_data / "sf0.01")
    estimates = {
        row[:2]: row[2:]
        for row in rows(buckets.hot_keys_approx(spark, str(test_data / "sf0.01")))
    }
    assert set(estimates) <= {row[:2] for row in exact_counts}
    for kind, key, count, total in exact_counts:
        if (kind, key) in estimates:
            assert count >= 0.005 * total
            assert estimates[kind, key] == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
        else:
            assert count < 0.01 * total


def test_event_dedup_distinguishes_null_from_empty_user_id(warehouse, shop):
    shop.deliver(
        "topic_log",
        make_page_view(MIDNIGHT_MS),
        make_page_view(MIDNIGHT_MS, uid="-1"),
        make_page_view(MIDNIGHT_MS, uid=""),
        make_page_view(MIDNIGHT_MS, uid=""),
    )
    assert rows(
        dedup.log_dedup_approx(warehouse.spark, str(shop.folder)), "uid", "msg_id"
    ) == [("", 3), ("-1", 1)]


def test_event_dedup_false_positives_stay_within_error_rate(spark, test_data, tmp_path):
    _, distinct_keys = run_sql(
        f"SELECT DISTINCT coalesce(uid, '-1'), ts FROM ({build_expected_sql('log_records')})",
        test_data / "sf0.01",
    )
    warehouse = Warehouse(
        Inputs(spark, str(test_data / "sf0.01")),
        str(tmp_path / "tables"),
        str(tmp_path / "progress"),
    )
    expected_per_minute = sum(
        size**2 for size in Counter(ts // 60_000 for _, ts in distinct_keys).values()
    ) // len(distinct_keys)
    warehouse.run(
        partial(
            dedup.start_event_dedup,
            expected_per_minute=expected_per_minute,
            error_rate=0.01,
        )
    )
    output_keys = rows(warehouse.read(dedup.DISTINCT_EVENTS), "uid", "ts")
    assert len(set(output_keys)) == len(output_keys)
    assert set(output_keys) < set(distinct_keys)
    assert len(output_keys) >= 0.99 * len(distinct_keys)


def test_required_hash_bits_rejects_unachievable_error_rate():
    with pytest.raises(ValueError, match="64-bit"):
        dedup.required_hash_bits(10**12, 1e-9)
