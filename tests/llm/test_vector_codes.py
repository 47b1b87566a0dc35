import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm import brute_force
from tillhouse.llm.hilbert_blocks import Blocks, hilbert_keys, hilbert_order
from tillhouse.llm.vector_codes import decode_vectors, encode_vectors, train_codebooks

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def train_and_encode(spark, input_rows, **train_kwargs):
    vectors_df = spark.createDataFrame(input_rows, VECTORS_SCHEMA).repartition(3)
    codebooks = train_codebooks(vectors_df, **train_kwargs)
    encoded_rows = (
        encode_vectors(vectors_df, codebooks)
        .orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .collect()
    )
    return codebooks.entries.tolist(), [
        (bytes(row.code), row.error) for row in encoded_rows
    ]


@pytest.mark.parametrize("axes, bits", [(1, 8), (2, 5), (3, 3), (4, 4), (8, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells.T.astype(np.uint8), bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("axes, longest_mean", [(1, 2), (4, 16)])
def test_shortlists_are_small_and_contain_nearest_centroid(axes, longest_mean):
    points = np.random.default_rng(1).normal(0, 32, (30_001, axes)).astype(np.int64)
    codebook, points = points[:64], points[hilbert_order(points)]
    blocks = Blocks.of(points)
    distances = ((points[:, None] - codebook) ** 2).sum(2)
    shortlists = blocks.shortlists(codebook)
    assert shortlists.sum(1).mean() < longest_mean

    assignments, min_distances = (
        array.ravel()[: len(points)] for array in blocks.nearest(codebook, shortlists)
    )
    assert (assignments == distances.argmin(1)).all() and (
        min_distances == distances.min(1)
    ).all()
    clusters = [points[assignments == centroid_id] for centroid_id in range(64)]
    assert blocks.totals(codebook).tolist() == [
        [*cluster.sum(0), len(cluster)] for cluster in clusters
    ]


@pytest.mark.parametrize("spread", [2 / 256, 0.2, 3e3, 3e6])
def test_codes_match_brute_force_with_ties_duplicates_and_large_values(spark, spread):
    vectors = np.random.default_rng(2).uniform(-spread, spread, (400, 6)).tolist()
    vectors[::3] = [vectors[0]] * len(vectors[::3])
    assert train_and_encode(
        spark, list(enumerate(vectors)), parts=2, entries=9
    ) == brute_force.compute_pq_codes(vectors, 2, 9)


def test_selects_nearest_centroid_when_distances_overflow_int64(spark):
    vectors = [
        [4e9, -4e9],
        [-4e9, 4e9],
        [0.0, 0.0],
        [4e9, -4e9 + 1],
        [0.5, 0.0],
        [-4e9, 3e9],
    ]
    codebooks, codes = brute_force.compute_pq_codes(vectors, 1, 3)
    expected = [(code, error if error < 2**63 else None) for code, error in codes]
    assert train_and_encode(spark, list(enumerate(vectors)), parts=1, entries=3) == (
        codebooks,
        expected,
    )


def test_drops_invalid_vectors_and_zero_pads_short_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 0.0],
        [math.inf],
        [0.0, -math.inf],
        [1e300],
    ]
    valid_rows = [
        (7, [-0.5]),
        (7, [0.25, 0.5, -0.001]),
        (8, []),
        (8, []),
        (None, [1.0, 1.0, 1.0]),
    ]
    padded_vectors = [vector + [0.0] * (4 - len(vector)) for _, vector in valid_rows]
    assert train_and_encode(
        spark, [*enumerate(invalid_vectors), *valid_rows], parts=2, entries=2
    ) == brute_force.compute_pq_codes(padded_vectors, 2, 2)


def test_small_input_round_trips_losslessly_and_preserves_extra_columns(spark):
    input_rows = [(i, [i / 256, -i / 128] * 8) for i in range(5)]
    vectors_df = spark.createDataFrame(input_rows, VECTORS_SCHEMA).withColumns(
        dict.fromkeys(["code", "part", "a.b"], F.lit("given"))
    )
    codebooks = train_codebooks(vectors_df)
    decoded_df = decode_vectors(encode_vectors(vectors_df, codebooks), codebooks)
    expected = [(*row, 0, "given", "given") for row in input_rows]
    assert rows(decoded_df, "vec_id", "decoded", "error", "part", "`a.b`") == expected


def test_empty_table_returns_empty_codebooks(spark):
    assert train_and_encode(spark, [], parts=2) == ([[], []], [])
