from fractions import Fraction
from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tillhouse.llm import prefix_cells
from tillhouse.llm.prefix_cells import (
    gather,
    may_match,
    meetings,
    explode_prefix_entries,
    prefix_lengths,
)


@pytest.mark.parametrize(
    ("threshold", "min_gain"), [("0.8", 0), ("0.7", 2), ("0.4", 0)]
)
def test_splitting_and_tiling_preserve_all_similar_pairs(
    spark, monkeypatch, threshold, min_gain
):
    # Force a split attempt on every cell down to the maximum depth, and make most cells span multiple tiles.
    for name, value in {
        "PAIRS_PER_ENTRY": 0,
        "MIN_GAIN": min_gain,
        "TILE_SIDE": 16,
    }.items():
        monkeypatch.setattr(prefix_cells, name, value)
    rng = Random(min_gain)
    min_similarity = Fraction(threshold)
    token_sets = list(
        {frozenset(rng.sample(range(20), rng.randint(1, 19))) for _ in range(300)}
    )
    lengths = prefix_lengths(
        np.array([len(tokens) for tokens in token_sets]), min_similarity
    )
    prefix_rows = [
        (i, len(tokens), sorted(tokens)[: lengths[i]])
        for i, tokens in enumerate(token_sets)
    ]
    prefixes_df = spark.createDataFrame(
        prefix_rows, "id long, size long, prefix array<long>"
    ).coalesce(1)

    entries_df = explode_prefix_entries(prefixes_df, min_similarity).withColumn(
        "asks", F.expr("id % 3 > 0")
    )
    candidate_pairs_df = meetings(
        gather(entries_df, prefixes_df, ["id"], min_similarity), ["id"]
    )
    match_filter = may_match(
        F.expr("size + other.size"),
        F.least("rest", "other.rest"),
        F.lit(0),
        min_similarity,
    )
    similar_pairs = {
        (left_id, right_id)
        for (left_id, left), (right_id, right) in permutations(enumerate(token_sets), 2)
        if left_id % 3 and len(left & right) >= min_similarity * len(left | right)
    }
    assert similar_pairs and similar_pairs <= set(
        rows(
            candidate_pairs_df.filter(match_filter)
            .selectExpr("id", "other.id AS partner")
            .distinct()
        )
    )
