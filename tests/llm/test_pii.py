"""Tests for PII detection and masking. All names, addresses, numbers and credentials are fictitious."""

import re
from collections.abc import Iterator
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text
from tillhouse.llm.pii import sample_excerpts, find_pii, mask_pii, train_pii_model
from tillhouse.llm.pii_examples import generate_labelled_examples
from tillhouse.llm.pii_patterns import find_pattern_spans
from tillhouse.llm.semi_crf import Lattice, Segment, SemiCrf

TEXT_FRAGMENTS = [
    *"a_@@..- +(é٣1",
    "25",
    "256",
    "0007",
    "1.2.3",
    "b@c.d",
    "4111 1111 1111 1111",
    "+1 (555) 010",
]

# Handwritten sentences with the ground-truth spans in square brackets.
SENTENCES = """
Dr. [Smith] will see you now.
Dear Valued Customer, your parcel is on its way.
Sales rose in 2019 2020 2021 2022 and then fell.
The report by [John Smith] came out on Monday.
She moved to [221B Baker St] last winter.
Wir wohnen in der [Hauptstraße 12] neben der Schule.
Please thank Mrs. [Okafor] and Prof. [Li Wen] for their help.
Hello [Maria], are you coming tonight?
The New York Stock Exchange opens at 9:30.
Chapter 12 explains the Roman Empire in 40 pages.
Our office at [1600 Larkspur Avenue] closes early.
Ring me on [(020) 555-0147] after six.
My name is [Tariq Rahman] and I teach chemistry.
Hello World is the first program that most people write.
Upgrade to version 3.11.4 before 2024-06-30.
The card [5500 1234 5678 9011] was declined twice.
Her SSN is [219-09-9999], according to the form.
Put password=[h7Kq92LmZx41] into the settings file.
Herr [Lindner] wartet am [Birkenweg 4a] auf das Taxi.
It was [Sophie Marchand] who found the mistake.
About 300 Spanish Soldiers crossed the river in 1810.
Room 101 is on the first floor, past Gate 7.
[Oluwaseun Adeyemi] signed the lease yesterday.
The bakery at [14 rue des Lilas] sells out by noon.
Send the keys to Mr. [Van Dyke], [9 Old Mill Lane].
""".strip().splitlines()


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(9)
    sentences = [
        ". ".join(generate_text(rng, rng.randint(1, 9)).capitalize() for _ in range(9))
        for _ in range(300)
    ]
    return train_pii_model(documents(spark, [*EDGE_CASE_TEXTS, *sentences]))


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
@settings(deadline=None, database=None, max_examples=2000)
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == brute_force.find_pattern_matches(text)


@pytest.mark.parametrize("seed", range(5))
def test_dynamic_programming_matches_exhaustive_enumeration(seed):
    rng = np.random.default_rng(seed)
    n_tokens = 6
    max_length = 3
    n_kinds = 2
    crf = SemiCrf(
        rng.normal(-0.2, 1, (40, n_kinds)), rng.normal(0, 1, (n_kinds, n_kinds))
    )
    allowed = np.arange(n_tokens) + np.arange(max_length)[:, None] < n_tokens
    feature_indices = [
        rng.integers(40, size=shape)
        for shape in [(1, n_tokens), (1, n_tokens), (max_length, 2, n_tokens)]
    ]
    lattice = Lattice(*feature_indices, allowed, np.zeros(n_tokens, int))

    def enumerate_segmentations(start: int) -> Iterator[list[Segment]]:
        yield from enumerate_segmentations(start + 1) if start < n_tokens else [[]]
        for end_offset, kind in np.ndindex(min(max_length, n_tokens - start), n_kinds):
            segment = Segment(
                start,
                start + end_offset,
                kind,
                crf.scores(lattice, end_offset)[start, kind],
            )
            yield from (
                [segment, *rest]
                for rest in enumerate_segmentations(start + end_offset + 1)
            )

    def get_transitions(path: list[Segment]) -> list[tuple[int, int]]:
        return [
            (a.kind, b.kind) for a, b in zip(path, path[1:]) if a.last + 1 == b.first
        ]

    paths = list(enumerate_segmentations(0))
    path_weights = np.exp(
        [
            sum(s.score for s in path)
            + sum(crf.transitions[t] for t in get_transitions(path))
            for path in paths
        ]
    )
    segment_marginals = np.zeros((max_length, n_tokens, n_kinds))
    transition_counts = np.zeros((n_kinds, n_kinds))
    for path, probability in zip(paths, path_weights / path_weights.sum()):
        for segment in path:
            segment_marginals[
                segment.last - segment.first, segment.first, segment.kind
            ] += probability
        for pair in get_transitions(path):
            transition_counts[pair] += probability
    assert (
        crf.best_segmentation(crf.contenders(lattice)) == paths[path_weights.argmax()]
    )
    assert all(
        map(
            np.allclose,
            crf.expectations(lattice),
            (segment_marginals, transition_counts),
        )
    )


def test_masks_both_model_and_pattern_spans(spark, model):
    text = "Ö😀 ask Dr. Jane Smith at 221 Baker Street, jane@example.org or (415) 555-2671.\nSSN 078-05-1120 in v1.2.3"
    pii_df = find_pii(
        documents(
            spark, [text, 'set token = "9f8e7d6c5b4a39281706" on 10.0.0.1', None]
        ),
        model,
    )
    assert collect_sorted(
        mask_pii(pii_df), "text", "filter(spans, span -> span.by_pattern).kind"
    ) == [
        (
            "Ö😀 ask Dr. <NAME> at <ADDRESS>, <EMAIL> or <PHONE>.\nSSN <SSN> in v1.2.3",
            ["email"],
        ),
        ('set token = "<SECRET>" on <IP>', ["ip"]),
        (None, []),
    ]


def test_precision_and_recall_on_held_out_examples(spark, model):
    rng = Random(10)
    examples = list(
        generate_labelled_examples(
            [generate_text(rng, 12, "south") for _ in range(500)], 500, seed=11
        )
    )
    result_rows = collect_sorted(
        find_pii(documents(spark, [text for text, _ in examples]), model), "spans"
    )
    expected = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }
    actual = {
        (doc_id, *span[:3])
        for doc_id, (spans,) in enumerate(result_rows)
        for span in spans
    }
    assert len(expected & actual) >= 0.95 * max(len(expected), len(actual))


def test_precision_and_recall_on_handwritten_sentences(spark, model):
    texts = [re.sub(r"[][]", "", sentence) for sentence in SENTENCES]
    expected = {
        (doc_id, entity)
        for doc_id, sentence in enumerate(SENTENCES)
        for entity in re.findall(r"\[(.*?)]", sentence)
    }
    result_rows = collect_sorted(find_pii(documents(spark, texts), model), "spans")
    actual = {
        (doc_id, texts[doc_id][span.start : span.end])
        for doc_id, (spans,) in enumerate(result_rows)
        for span in spans
    }
    assert len(expected & actual) >= 0.9 * len(actual), actual - expected
    assert len(expected & actual) >= 0.8 * len(expected), expected - actual


def test_excerpts_cover_entire_text_without_splitting_matches(spark):
    rng = Random(13)
    entities = [
        "4111 1111 1111 1111",
        "+49 30 1234 5678",
        f"{'x' * 300}@example.org",
    ] * 20
    text = " ".join(
        f"{generate_text(rng, rng.randrange(5, 60))} {entity}" for entity in entities
    )
    excerpts = sample_excerpts(
        documents(spark, [text]), sample_size=1, count=1000, excerpt_words=16
    )
    assert sorted(" ".join(excerpts).split()) == sorted(text.split())
    assert sum(len(find_pattern_spans(excerpt)) for excerpt in excerpts) == len(
        entities
    )
    assert (
        len(
            sample_excerpts(
                documents(spark, [text]), sample_size=1, count=30, excerpt_words=16
            )
        )
        == 30
    )


def test_ties_resolve_to_leftmost_segmentation():
    crf = SemiCrf(np.zeros((1, 2)), np.zeros((2, 2)))
    candidates = [
        Segment(1, 2, 0, 1.0),
        Segment(0, 1, 1, 1.0),
        Segment(0, 1, 0, 1.0),
        Segment(5, 5, 0, 0.0),
    ]
    assert crf.best_segmentation(candidates) == [Segment(0, 1, 0, 1.0)]


def test_clean_texts_have_no_spans_and_long_texts_are_fully_scanned(spark, model):
    long_text = generate_text(Random(12), 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{'a' * 300_000} @ {'.' * 300_000}",
        f"{long_text} call 030 1234 5678",
    ]
    actual = collect_sorted(find_pii(documents(spark, texts), model), "spans")
    assert actual == [([],)] * (len(texts) - 1) + [
        ([("phone", len(long_text) + 6, len(long_text) + 19, False)],)
    ]
