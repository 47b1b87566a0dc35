import os
from random import Random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.compare import rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    table,
)
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.suffix_array import compute_permuted_lcp, build_suffix_array


@given(
    st.binary()
    | st.lists(
        st.sampled_from([b"a", b"ab", b"abaab" * 5, b"\0", b"\xff"]), max_size=80
    ).map(b"".join)
)
@example(b"a" * 3000)
@example(generate_text(Random(8), 1500).encode())
@settings(deadline=None, database=None, max_examples=300)
def test_suffix_array_and_lcp_match_brute_force(data):
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *expected], expected)
    ]
    assert (
        compute_permuted_lcp(np.frombuffer(data, np.uint8), suffix_array)[
            suffix_array
        ].tolist()
        == expected_lcp
    )


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(400, 1 << 20), (400, 3000), (12, 200)]
)
def test_matches_brute_force(spark, length, shard_bytes):
    rng = Random(length)
    passages = [generate_text(rng, 200, language) for language in ("north", "east")]

    def generate_text_with_quote() -> str:
        quote = rng.choice(passages)[rng.randrange(20) :][
            : rng.randint(length // 2, 2 * length)
        ]
        return (
            generate_text(rng, rng.randrange(40))
            + quote
            + generate_text(rng, rng.randrange(40))
        )

    periodic_texts = [
        "a" * length,
        "b" * (length + 1),
        "xyz" * length,
        "(" + "The " * 3000 + ")",
        passages[0][:150] * 5,
    ]
    long_text = generate_text(rng, 15_000, "south")
    texts = [
        *EDGE_CASE_TEXTS,
        *periodic_texts,
        long_text,
        long_text[30_000:70_000],
        *[generate_text_with_quote() for _ in range(120)],
    ]
    actual = collect_sorted(
        remove_repeats(documents(spark, texts), length, shard_bytes),
        "removed",
        "remainder",
    )
    assert actual == brute_force.remove_repeated_substrings(texts, length)


def test_min_length_is_inclusive_and_repeats_do_not_span_documents(spark):
    first, second, third = (Random(seed).randbytes(200).hex() for seed in range(3))
    texts = [
        f"<{first}>",
        f"[{first}]",
        f"<{second[1:]}>",
        f"[{second[1:]}]",
        third,
        third[:200],
        third[200:],
    ]
    actual = collect_sorted(
        remove_repeats(documents(spark, texts, partitions=1)), "string(remainder)"
    )
    assert actual == [("<>",), ("[]",), *[(text,) for text in texts[2:]]]


def test_handles_duplicate_rows_duplicate_ids_null_ids_and_long_text(spark):
    repeated_text = Random(1).randbytes(300).hex()
    unique_text = Random(2).randbytes(1_500_000).hex()
    input_rows = [
        (1, repeated_text),
        (1, repeated_text),
        (2, "short"),
        (2, "short"),
        (2, unique_text),
        (None, f"{unique_text[-500:]}!"),
    ]
    docs = table(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in input_rows]
    )
    expected = [(1, 0), (1, 0), (2, 2_999_500), (2, 5), (2, 5), (None, 1)]
    assert rows(remove_repeats(docs), "doc_id", "length(remainder)") == expected
