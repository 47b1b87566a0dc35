from random import Random

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tillhouse.llm import collocations
from tillhouse.llm.collocations import (
    get_top_collocations,
    chunk_dictionary,
    find_collocations,
    find_frequent_phrases,
)


def generate_repetitive_text(rng: Random, n_words: int) -> str:
    """Generate text from a small vocabulary and every delimiter type, so that many phrases repeat and tie."""
    words = rng.choices(
        ["a", "B", "b", "É", "é", "ｚ", "😀", "x\x1fy", "new York city", "ad hoc"],
        k=n_words,
    )
    return "".join(
        word + rng.choice([*" " * 40, " \t ", "\xa0", *".,;:!?\n\v\f\r"])
        for word in words
    )


def test_phrases_and_ranks_match_brute_force(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_repetitive_text(rng, rng.randrange(200)) for _ in range(60)],
        "la " * 400_000,
    ]
    input_rows = [
        {"text": text, "lang": ["en", "fr", None, "und"][i % 4]}
        for i, text in enumerate(texts)
    ]
    input_rows += [input_rows[20]] * 30
    docs = table(spark, input_rows).withColumns(
        dict.fromkeys(["chunk", "count", "phrase", "a.b"], F.lit(1))
    )

    expected = [
        (lang, rank, *collocation)
        for lang in ("en", "fr", "und")
        for lang_texts in [
            [row["text"] for row in input_rows if (row["lang"] or "und") == lang]
        ]
        for rank, collocation in enumerate(
            brute_force.score_collocations(lang_texts, min_count=3)[:70], 1
        )
    ]
    assert (
        sorted(rows(get_top_collocations(find_collocations(docs, min_count=3), top=70)))
        == expected
    )
    assert len(expected) == 210


@pytest.mark.parametrize("max_words, spacing", [(2, 1), (4, 2), (5, 7)])
def test_chunk_overlaps_are_counted_once_with_saturated_prefilter(
    spark, monkeypatch, max_words, spacing
):
    monkeypatch.setattr(collocations, "SIEVE_ROWS", (2, 2))
    texts = [generate_repetitive_text(Random(seed), 300) for seed in range(10)]
    counts_df = find_frequent_phrases(
        chunk_dictionary(documents(spark, texts), max_words, spacing),
        max_words,
        min_count=2,
    )
    expected = {
        " ".join(ngram): count
        for ngram, count in brute_force.count_phrases(texts, max_words).items()
        if count > 1
    }
    assert dict(rows(counts_df, "phrase", "count")) == expected


def test_chunk_dictionary_deduplicates_passages_at_any_offset(spark):
    rng = Random(2)
    passage = generate_text(rng, 2000)
    texts = [
        f"{generate_text(rng, i % 7)} {passage} {generate_text(rng, 3)}"
        for i in range(50)
    ]
    word_counts = (
        chunk_dictionary(documents(spark, texts))
        .selectExpr("sum(owned)", "sum(owned * frequency)")
        .first()
    )
    assert (
        word_counts[1] == sum(len(text.split()) for text in texts) > 15 * word_counts[0]
    )


def test_scores_are_exact_beyond_int64_range(spark, monkeypatch):
    high_count, low_count = 3 * 10**17 + 1, 10**17
    chunks = [
        ("en", b"ad hoc", 2, high_count),
        ("en", b"ad hoc rule", 3, low_count),
        ("en", b"ad", 1, 7),
    ]
    dictionary_df = spark.createDataFrame(
        chunks, "lang string, chunk binary, owned int, frequency long"
    )
    monkeypatch.setattr(collocations, "chunk_dictionary", lambda *_: dictionary_df)
    expected = [
        ("ad hoc rule", low_count, 399_999),
        ("ad hoc", high_count + low_count, 999_999),
    ]
    assert (
        rows(find_collocations(documents(spark, [])), "phrase", "a", "score")
        == expected
    )


@pytest.mark.parametrize("texts", [[], [None, "", " . "]])
def test_input_without_words_produces_no_phrases(spark, texts):
    assert rows(get_top_collocations(find_collocations(documents(spark, texts)))) == []
