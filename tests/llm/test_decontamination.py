from random import Random

from tests.compare import rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    table,
)
from tillhouse.llm.decontamination import find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def test_matches_brute_force_across_item_lengths(spark):
    rng = Random(13)
    items = [(size, generate_text(rng, size, "south")) for size in (*range(1, 16), 40)]
    items += [
        items[-1],
        (40, "la " * 30),
        (41, items[-1][1]),
        (None, "no id"),
        (50, None),
        (51, "?!"),
        (52, "É x_y"),
    ]

    def generate_text_with_excerpt() -> str:
        words = (rng.choice(items)[1] or "").split(" ")
        excerpt = words[rng.choice([0, 0, 1, 5]) :][: rng.choice([12, 13, 14, 99])]
        return f"{generate_text(rng, rng.randrange(9))} {rng.choice([' ', ', ', '-']).join(excerpt).title()}"

    texts = [
        *EDGE_CASE_TEXTS,
        "é x y",
        "É X.Y",
        *[
            " ".join(generate_text_with_excerpt() for _ in range(i % 4))
            for i in range(400)
        ],
    ]
    result_df = find_contamination(
        documents(spark, texts), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert collect_sorted(
        result_df, "n_words", "n_hit", "item_ids"
    ) == brute_force.contamination(texts, items)


def test_contamination_threshold_with_duplicate_ids_null_id_and_long_text(spark):
    item = generate_text(Random(14), 13)
    input_rows = [
        (1, "x " * 247 + item),
        (1, "x " * 247 + item),
        (1, "x " * 248 + item),
        (None, "x y " * 150_000 + item),
    ]
    docs = table(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in input_rows]
    )
    result_df = find_contamination(
        docs, spark.createDataFrame([(7, item)], BENCHMARK_SCHEMA)
    )
    expected = [
        (1, 260, 13, True),
        (1, 260, 13, True),
        (1, 261, 13, False),
        (None, 300_013, 13, False),
    ]
    assert rows(result_df, "doc_id", "n_words", "n_hit", "contaminated") == expected


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        documents(spark, ["a b", None]), spark.createDataFrame([], BENCHMARK_SCHEMA)
    )
    assert collect_sorted(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(2, 0, [], False), (0, 0, [], False)]
