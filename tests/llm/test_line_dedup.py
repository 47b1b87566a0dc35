from fractions import Fraction
from itertools import batched
from random import Random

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
from tillhouse.llm import line_dedup, prefix_cells
from tillhouse.llm.line_dedup import remove_similar_lines


def test_removes_line_even_if_its_earlier_match_was_removed(spark):
    texts = ["a b c d\n\nD C B a a", "a b c d e\nx", "a b c d e f\n \na b c z"]
    actual = collect_sorted(
        remove_similar_lines(documents(spark, texts)), "text", "n_lines", "n_removed"
    )
    assert actual == [("a b c d\n", 2, 1), ("x", 2, 1), (" \na b c z", 2, 1)]


@pytest.mark.parametrize(
    ("threshold", "neighbours"), [("0.8", 256), ("0.8", 1), ("0.55", 4)]
)
def test_matches_brute_force(spark, threshold, neighbours):
    rng = Random(neighbours)
    originals = [
        generate_text(rng, size) for size in (1, 3, 5, 9, 10, 20, 20, 45, 90, 400)
    ]
    variants = [
        replace_random_words(rng, line, rng.randint(0, 1 + len(line) // 30))
        for line in rng.choices(originals, k=700)
    ]
    lines = variants + [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(1, 12))) for _ in range(700)
    ]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)],
    ]
    expected = brute_force.without_similar_lines(
        dict(enumerate(texts)), Fraction(threshold)
    )
    deduplicated_df = remove_similar_lines(
        documents(spark, texts), float(threshold), neighbours
    )
    assert collect_sorted(deduplicated_df, "text") == [
        (text,) for text in expected.values()
    ]


def test_finds_match_when_top_candidate_is_false_positive(spark):
    # Parity bitmaps are a weak filter for lines this long, so a decoy that shares one rare word often ranks first.
    rng = Random(0)
    cases = range(12)
    decoys = range(60)
    lines = [
        [*rng.sample(range(2000), 588), *[f"{case}/{decoy}" for case in cases]]
        for decoy in decoys
    ]
    for case in cases:
        original = [f"{case}-{i}" for i in range(600)]
        lines += [original, original[60:] + [f"{case}/{decoy}" for decoy in decoys]]
    deduplicated_df = remove_similar_lines(
        documents(spark, [" ".join(map(str, line)) for line in lines])
    )
    assert collect_sorted(deduplicated_df, "n_removed") == [(0,)] * len(decoys) + [
        (0,),
        (1,),
    ] * len(cases)


def test_templated_lines_generate_few_candidate_pairs(spark, monkeypatch):
    def record_pair_count(*args):
        candidate_pairs_df = prefix_cells.meetings(*args)
        pair_counts.append(candidate_pairs_df.count())
        return candidate_pairs_df

    # Synthetic order log. Two lines are similar if and only if at least three of their four fields match.
    rng = Random(2)
    template = "order from u{} for item s{} shipped to c{} on day d{}"
    orders = [rng.choices(range(100), k=4) for _ in range(160_000)]
    seen, pair_counts, expected_lines = set(), [], []
    for fields in orders:
        patterns = {(i, *fields[:i], *fields[i + 1 :]) for i in range(4)}
        expected_lines += [template.format(*fields)] * seen.isdisjoint(patterns)
        seen |= patterns
    texts = [
        "\n".join(template.format(*fields) for fields in batch)
        for batch in batched(orders, 50)
    ]

    monkeypatch.setattr(line_dedup, "meetings", record_pair_count)
    actual = collect_sorted(
        remove_similar_lines(documents(spark, texts, partitions=8)), "text"
    )
    assert [line for (text,) in actual for line in text.splitlines()] == expected_lines
    assert pair_counts[0] < 50 * len(orders)


def test_handles_long_lines_and_large_line_counts(spark):
    numbers = list(map(str, range(60_000)))
    texts = [
        " ".join(numbers),
        " ".join(numbers[12_000:]),
        " ".join(numbers[:47_999]),
        "\n".join(numbers * 2),
    ]
    deduplicated_df = remove_similar_lines(documents(spark, texts))
    assert collect_sorted(deduplicated_df, "n_lines", "n_removed") == [
        (1, 0),
        (1, 1),
        (1, 0),
        (120_000, 60_000),
    ]


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    input_rows = [
        (None, "a b\nown"),
        (1, "a b"),
        (1, "a b"),
        (2, "c d"),
        (2, "e f\nc d"),
    ]
    docs = table(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in input_rows]
    )
    expected = [(1, "a b"), (1, "a b"), (2, "c d"), (2, "e f"), (None, "own")]
    assert rows(remove_similar_lines(docs), "doc_id", "text") == expected
