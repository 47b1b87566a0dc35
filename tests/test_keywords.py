"""Accuracy and performance tests for keyword segmentation."""

import re
import time
from functools import cache
from itertools import accumulate, pairwise
from random import Random

import pytest

from tests.compare import rows, run_sql
from tillhouse.operators.keywords import (
    register_keyword_function,
    with_smart_keywords,
    count_unambiguous_words,
)
from tillhouse.plans.dws.search import keyword_smart_segmentation
from tillhouse.plans.expected import build_expected_sql

NUMBER_PATTERN = "[0-9.]+|[零一二两三四五六七八九十百千万亿]+"


def words(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "word string").coalesce(1)


def normalize_text(text):
    half_width = "".join(
        chr(ord(char) - 0xFEE0) if "！" <= char <= "～" else char for char in text
    )
    return re.sub("[A-Z]", lambda match: match[0].lower(), half_width)


class ReferenceSegmenter:
    """Reference implementation that checks a smart segmentation is valid and has minimal cost by trying substrings."""

    def __init__(self, lexicon, units):
        self.units = {normalize_text(word.strip(" ")) for word in units if word}
        self.words = {
            normalize_text(word.strip(" ")) for word in lexicon if word
        } | self.units
        self.quantity = re.compile(
            f"[a-z0-9.]+|(?:{NUMBER_PATTERN})(?:{'|'.join(map(re.escape, self.units))}|)"
        )
        self.unknown = cache(self.unknown)

    def unknown(self, token):
        """Return the number of unknown characters in a token, or infinity if it is not a valid keyword."""
        return (
            0
            if token in self.words or self.quantity.fullmatch(token)
            else 1 if len(token) == 1 else float("inf")
        )

    def least_cost(self, span, max_candidates=60):
        best = {0: (0, 0)}
        for end in range(1, len(span) + 1):
            if end == len(span) or not span[end - 1 : end + 1].isascii():
                starts = list(best)[-max_candidates:]
                best[end] = min(
                    (best[start][0] + self.unknown(span[start:end]), best[start][1] + 1)
                    for start in starts
                )
        return best[len(span)]

    def check(self, phrase, keywords):
        spans = re.findall(
            r"(?:[a-z0-9一-龥]|(?<=[0-9])\.(?=[0-9]))+", normalize_text(phrase)
        )
        assert "".join(keywords) == "".join(spans), phrase
        assert set(accumulate(map(len, spans))) <= set(
            accumulate(map(len, keywords))
        ), phrase
        min_cost = [sum(costs) for costs in zip((0, 0), *map(self.least_cost, spans))]
        assert [sum(map(self.unknown, keywords)), len(keywords)] == min_cost, phrase


def test_smart_segmentation_has_minimal_cost(spark):
    rng = Random(3)
    alphabet = "甲乙丙丁三十个斤kＫg1２..- 🙂"
    lexicon = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(80)
    ] + [None, "", " 甲乙 "]
    units = ["个", "斤甲", "kg", "g丙", "2丁"]
    phrases = ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(2000)]
    segmented_df = with_smart_keywords(
        words(spark, phrases), "word", words(spark, lexicon), words(spark, units)
    )
    reference = ReferenceSegmenter(lexicon, units)
    for phrase, keywords in segmented_df.collect():
        reference.check(phrase, keywords)


def test_smart_segmentation_has_minimal_cost_on_sample_data(spark, test_data):
    def fetch_column(sql):
        return [value for (value,) in run_sql(sql, test_data / "sf0.01")[1]]

    custom_words = "\n".join(
        fetch_column("SELECT content FROM text_files WHERE path_name LIKE 'lexicon/%'")
    ).splitlines()
    general_words = fetch_column("SELECT word FROM general_lexicon")
    reference = ReferenceSegmenter(
        custom_words + general_words,
        fetch_column("SELECT word FROM general_lexicon WHERE kind = 'unit'"),
    )
    phrases_sql = f"SELECT phrase FROM search_phrases UNION SELECT phrase FROM ({build_expected_sql('keyword_segmentation')})"
    keywords_by_phrase = {phrase: [] for phrase in fetch_column(phrases_sql) if phrase}
    for phrase, seq, keyword in sorted(
        rows(keyword_smart_segmentation(spark, str(test_data / "sf0.01")))
    ):
        keywords_by_phrase.setdefault(phrase, []).append(keyword)
        assert seq == len(keywords_by_phrase[phrase])
    for phrase, keywords in keywords_by_phrase.items():
        reference.check(phrase, keywords)


def test_learned_word_counts_improve_boundary_f1(spark):
    # Synthetic words use a small alphabet so that many segmentations tie. Frequencies follow Zipf's law, as in real text.
    rng = Random(4)
    characters = [chr(0x5200 + offset) for offset in range(20)]
    sampled_words = [
        "".join(rng.choices(characters, k=rng.choice([2, 3, 3, 3])))
        for _ in range(6000)
    ]
    lexicon = list(dict.fromkeys(sampled_words))
    cum_weights = list(accumulate(1 / rank for rank in range(1, len(lexicon) + 1)))
    corpus = [
        rng.choices(lexicon, cum_weights=cum_weights, k=rng.randint(2, 5))
        for _ in range(12_000)
    ]
    lexicon_df = words(spark, lexicon)
    held_out = {"".join(tokens): tokens for tokens in corpus[:2000]}
    counts = count_unambiguous_words(
        words(spark, {"".join(tokens) for tokens in corpus} - set(held_out)),
        "word",
        lexicon_df,
    )

    def compute_boundary_f1(**kwargs):
        true_positives = total = 0
        for phrase, keywords in with_smart_keywords(
            words(spark, held_out), "word", lexicon_df, **kwargs
        ).collect():
            predicted, expected = (
                set(accumulate(map(len, tokens[:-1])))
                for tokens in (keywords, held_out[phrase])
            )
            true_positives = true_positives + len(predicted & expected)
            total = total + len(predicted) + len(expected)
        return 2 * true_positives / total

    baseline_f1 = compute_boundary_f1()
    learned_f1 = compute_boundary_f1(counts=counts)
    assert learned_f1 > 0.98 and 1 - learned_f1 < 0.25 * (1 - baseline_f1)


@pytest.mark.parametrize(
    ("smart", "call"),
    [
        (False, "p, LATERAL cut_keywords(p.phrase)"),
        (
            True,
            "(SELECT cut_keywords_list(phrase) AS keywords FROM p), LATERAL explode(keywords) AS pieces(keyword)",
        ),
    ],
)
def test_segmentation_time_scales_linearly_with_phrase_length(spark, smart, call):
    session = spark.newSession()
    lexicon = [chr(0x5200 + offset) + "机" for offset in range(400)] + [
        "手机",
        "手机壳",
        "机壳",
    ]
    register_keyword_function(words(session, lexicon), smart=smart)

    def measure_seconds(num_chars):
        phrases_sql = f"SELECT repeat('手机壳的', int(id)) AS phrase FROM range({num_chars // 4}, {num_chars // 4 + 1})"
        start_time = time.perf_counter()
        result = session.sql(
            f"WITH p AS ({phrases_sql}) SELECT count(*), max(keyword) FROM {call}"
        ).first()
        assert result == (num_chars // 2, "的")
        return time.perf_counter() - start_time

    _, *durations = map(measure_seconds, (1000, 250_000, 1_000_000))
    assert all(longer < 8 * shorter for shorter, longer in pairwise(durations))
