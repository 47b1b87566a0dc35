"""Test that output tables are independent of batch boundaries, restarts and failures.

A single warehouse ingests the edge-case dataset in three increments, starting with the last third of each topic. After
the second increment, every job is forced to replay its last batch, simulating a crash between writing the batch and
committing it to the checkpoint.
"""

from pathlib import Path

import pytest

from tests.compare import rows, run_sql
from tests.odd_shop import EdgeCaseShop
from tests.shop import LOOKUPS, Shop, simulate_crash_before_commit, write_files
from tillhouse.plans import daily_run
from tillhouse.plans.dwd import comments, order_lines, routing
from tillhouse.plans.dws import search, traffic
from tillhouse.plans.expected import build_expected_sql
from tillhouse.plans.index import JOB_NAMES, stages
from tillhouse.plans.moderation import words
from tillhouse.plans.ods import dedup
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.warehouse import Warehouse

# These jobs depend on arrival order by design and are tested separately: three drop late data, one expires state by
# arrival time, and the basic fact router applies an updated rule only to messages that arrive after it restarts.
ARRIVAL_DEPENDENT_JOBS = {
    "live-traffic",
    "live-changes",
    "live-comments",
    "product-arrival-windows",
    "fact-routing",
}
DELIVERY_ORDER = (2, 0, 1)


@pytest.fixture(scope="module")
def grown(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("grown")
    shop = Shop(base_dir / "input")
    topics = EdgeCaseShop(seed=2).topics
    warehouse = Warehouse(
        Inputs(spark, str(shop.folder)),
        str(base_dir / "tables"),
        str(base_dir / "progress"),
    )
    words.load_word_set(
        spark,
        str(write_files(base_dir, dict(LOOKUPS["text_files"])) / "words"),
        warehouse.output_dir,
    )
    for chunk_index in DELIVERY_ORDER:
        for topic, messages in topics.items():
            bounds = [
                len(messages) * i // len(DELIVERY_ORDER)
                for i in (chunk_index, chunk_index + 1)
            ]
            shop.deliver_rows(topic, messages[slice(*bounds)])
        if chunk_index == DELIVERY_ORDER[-1]:
            for checkpoint_dir in (base_dir / "progress").iterdir():
                simulate_crash_before_commit(checkpoint_dir)
        warehouse.run(*stages(set(JOB_NAMES) - ARRIVAL_DEPENDENT_JOBS))
    return warehouse


def test_event_dedup_state_persists_across_restarts(grown):
    _, expected = run_sql(
        f"SELECT uid, ts FROM ({build_expected_sql('running_sets')})",
        Path(grown.inputs.folder),
    )
    assert rows(grown.read(dedup.DISTINCT_EVENTS), "uid", "ts") == sorted(
        expected, key=repr
    )


def test_later_batches_retract_earlier_rows(grown):
    changelog_df = grown.spark.read.parquet(
        f"{grown.path(order_lines.ORDER_LINES.name)}/batches/*/*"
    )
    assert changelog_df.filter("sign = -1").count() > 0


def test_run_without_new_messages_writes_nothing(grown):
    paths_before = set(Path(grown.output_dir).rglob("*"))
    daily_run.run_warehouse(
        grown.spark, grown.inputs.folder, grown.output_dir, grown.progress_dir
    )
    assert set(Path(grown.output_dir).rglob("*")) == paths_before
