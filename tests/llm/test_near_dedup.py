from random import Random

import numpy as np
import pytest

from tests.compare import rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_sorted,
    generate_text,
    table,
)
from tillhouse.llm import near_dedup, set_sketch
from tillhouse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)


def build_sketches(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.full(len(sets), sets.shape[1])
    return set_sketch.compute_sketches(sets.ravel(), sizes, 160), sizes


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(15).integers(
        2**64, size=(20, 300), dtype=np.uint64
    )
    merged = set_sketch.merge(
        build_sketches(elements[:, :200])[0], build_sketches(elements[:, 100:])[0]
    )
    assert np.array_equal(
        set_sketch.merge(merged, build_sketches(elements[:, :0])[0]),
        build_sketches(elements)[0],
    )


@pytest.mark.parametrize(("own", "similarity"), [(0, 1.0), (10, 0.8), (35, 0.3)])
def test_estimates_and_band_collisions_track_jaccard_similarity(own, similarity):
    elements = np.random.default_rng(16).integers(
        2**64, size=(2000, 100), dtype=np.uint64
    )
    left = build_sketches(elements[:, own:])
    right = build_sketches(elements[:, : 100 - own])
    comparison = set_sketch.SketchComparison(*left, *right)
    assert comparison.similarity().mean() == pytest.approx(similarity, abs=0.01)
    assert comparison.similarity().std() < 0.04
    assert (comparison.may_reach(0.8) == (similarity >= 0.8)).all()
    band_collisions = (left[0] == right[0]).reshape(-1, 32, 5).all(axis=2)
    assert band_collisions.mean() == pytest.approx(similarity**5, abs=0.01)
    assert similarity < 0.8 or band_collisions.any(axis=1).all()


@pytest.mark.parametrize(
    ("width", "counts"), [(2, "hashed"), (5, "hashed"), (2, "exact")]
)
def test_matches_brute_force(spark, monkeypatch, width, counts):
    if counts == "exact":
        monkeypatch.setattr(near_dedup, "HASHED_SHINGLES", 0)
    rng = Random(width)
    originals = [generate_text(rng, size) for size in (1, 2, 4, 12, 50, 100, 100, 300)]
    texts = [
        replace_random_words(rng, text, rng.randrange(24 // width))
        for text in rng.choices(originals, k=400)
    ]
    sliding_window_words = generate_text(rng, 400).split(" ")
    texts += [
        *EDGE_CASE_TEXTS,
        *[
            " ".join(sliding_window_words[start : start + 100])
            for start in range(0, 300, 10)
        ],
    ]
    rng.shuffle(texts)
    expected = brute_force.near_duplicate_groups(dict(enumerate(texts)), width)
    grouped_df = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=width)
    )
    actual = collect_sorted(grouped_df, "n_shingles", "component_id", "kept")
    assert actual == [
        (n_shingles, component_id, component_id == doc_id)
        for doc_id, (n_shingles, component_id) in expected.items()
    ]


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    numbers = list(map(str, range(200_004)))
    long_text, at_threshold, below_threshold = (
        " ".join(words) for words in (numbers, numbers[40_000:], numbers[:160_003])
    )
    input_rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "A B"),
        (1, "other"),
        (None, "a  b"),
        (None, "lone"),
        (2, None),
        (3, None),
    ]
    input_rows += [(4, long_text), (5, at_threshold), (6, below_threshold)]
    docs = table(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in input_rows]
    )
    expected = [
        (1, 3),
        (1, 5),
        (2, None),
        (3, None),
        (4, len(long_text)),
        (6, len(below_threshold)),
        (None, 4),
    ]
    assert rows(drop_near_duplicates(docs), "doc_id", "length(text)") == expected


def test_skips_second_pass_when_first_pass_resolves_all_groups(spark, monkeypatch):
    calls = []
    original_confirmed = near_dedup._confirmed
    monkeypatch.setattr(
        near_dedup,
        "_confirmed",
        lambda *args: calls.append(1) or original_confirmed(*args),
    )
    text = " ".join(map(str, range(200)))
    grouped_df = group_near_duplicates(
        documents(spark, [text, f"{text} more", "something else"])
    )
    assert collect_sorted(grouped_df, "component_id") == [(0,), (0,), (2,)]
    assert len(calls) == 1
