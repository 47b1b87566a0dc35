from collections import Counter
from itertools import cycle
from random import Random

import pytest

from tests.compare import rows
from tests.llm import brute_force
from tests.llm.corpus import collect_sorted, table
from tillhouse.llm.mixing import mix_sources, plan_mix
from tillhouse.session import session_settings

# Sorted by code point, nulls last.
SOURCES = ["", "Z", "a", "big", "empty", "é", "～", "😀", None]


@pytest.fixture(scope="module")
def corpus():
    rng = Random(4)
    sources = rng.choices(SOURCES, [1, 1, 1, 6, 1, 1, 1, 2, 1], k=3000)
    texts = [
        None if source == "empty" else "w " * rng.randint(0, 80) for source in sources
    ]
    return [
        {"doc_id": doc_id, "source": row[0], "text": row[1]}
        for doc_id, row in enumerate(zip(sources, texts))
    ]


def test_source_volumes_approximate_capped_targets(spark, corpus):
    sizes = Counter(dict.fromkeys(SOURCES, 0))
    for row in corpus:
        sizes[row["source"]] += len(brute_force.words(row["text"]))
    targets = brute_force.compute_mix_targets(
        sizes, dict(zip(SOURCES, cycle([3, 1, 2])))
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan = plan_mix(table(spark, corpus), (3, 1, 2)).collect()
    assert len(plan) == len(corpus)
    for source, size in sizes.items():
        source_rows = [row for row in plan if row.source == source]
        min_copies = targets[source] // max(size, 1)
        assert all(
            row.source_size == size and row.target == pytest.approx(targets[source])
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {min_copies, min_copies + 1}
        assert all(
            row.taken == row.copies * row.size <= 2 * row.size for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            targets[source], rel=0.03
        )


def test_mix_matches_plan_regardless_of_partitioning_and_join_strategy(spark, corpus):
    plan = collect_sorted(
        plan_mix(table(spark, corpus, partitions=1), (3, 1, 2)), "doc_id", "copies"
    )
    mixed_df = mix_sources(
        table(spark, corpus[::-1], partitions=5), (3, 1, 2), broadcast_bytes=0
    )
    expected = [(doc_id, i + 1) for doc_id, copies in plan for i in range(copies)]
    assert sorted(rows(mixed_df, "doc_id", "copy")) == expected


def test_handles_named_weights_and_duplicate_rows(spark):
    input_rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "x " * 200_000),
        (2, "unnamed", "x"),
    ]
    docs = table(
        spark, [dict(zip(["doc_id", "source", "text"], row)) for row in input_rows]
    )
    expected = [
        (1, 4, 8.0, 4),
        (1, 4, 8.0, 4),
        (2, 1, 0.0, 0),
        (None, 200_000, 400_000.0, 400_000),
    ]
    assert (
        rows(
            plan_mix(docs, {"a": 1, None: 1}, volume=3),
            "doc_id",
            "source_size",
            "target",
            "taken",
        )
        == expected
    )
