"""Performance tests for large micro-batches: splittable input, compact filters and staging cleanup."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.compare import rows
from tillhouse.streaming.pruning import build_key_filter
from tillhouse.streaming.replay import iter_replay_batches


def test_replay_batch_is_splittable_across_tasks(warehouse, shop):
    rng = Random(1)
    # The payloads are random synthetic data.
    shop.deliver("topic_db", *[rng.randbytes(500).hex() for _ in range(10_000)])
    files = (
        next(iter_replay_batches(warehouse, "topic_db"))
        .inputs.topic("topic_db")
        .inputFiles()
    )
    assert sum(pq.read_metadata(file).num_row_groups for file in files) >= 4


@pytest.mark.parametrize("kind", ["string", "bigint"])
def test_key_filter_is_compact_and_exact_for_id_ranges(spark, kind):
    stored_df = spark.range(-5, 30_000).selectExpr(
        "id AS number", f"CAST(nullif(id, 0) AS {kind}) AS id"
    )
    expected_df = stored_df.filter(
        "number BETWEEN 8000 AND 14000 AND number % 3 <> 0 OR number % 997 = 0 OR number = -3"
    )
    filtered_df = build_key_filter(expected_df.select("id"))(stored_df)
    assert rows(filtered_df) == rows(expected_df)
    assert len(filtered_df._jdf.queryExecution().analyzed().toString()) < 5_000


def test_staged_data_is_cleaned_up_on_context_exit(spark, warehouse):
    with warehouse.staged(spark.range(3)) as outer_df:
        with pytest.raises(ZeroDivisionError), warehouse.staged(
            outer_df.filter("id < 0")
        ) as inner_df:
            divmod(1, inner_df.count())
        assert rows(outer_df) == [(0,), (1,), (2,)]
    assert not list(Path(warehouse.path("staging")).iterdir())
