from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    table,
)
from tillhouse.llm.frames import checkpointed

BENCHMARK_TEXT = generate_text(Random(21), 30)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(
        [(0, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    table(spark, []).write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, data_dir):
    rng = Random(22)
    clean_rows = [
        (f"{generate_text(rng, 60, lang)}\n{generate_text(rng, 60, lang)}", lang)
        for lang in ["north", "south"] * 15
    ]
    words = clean_rows[2][0].split()
    unique_line = generate_text(rng, 40)
    dirty_texts = {
        30: "1 + 1 = 2",
        31: clean_rows[0][0],
        32: f"{clean_rows[0][0].splitlines()[0]}\n{unique_line}",
        33: "\n".join(
            " ".join(words[start : start + 20]) for start in range(0, 120, 20)
        ),
        34: f"{generate_text(rng, 50)} {BENCHMARK_TEXT}",
    }
    input_rows = enumerate(
        [*clean_rows, *[(text, "north") for text in dirty_texts.values()]]
    )
    docs = table(
        spark,
        [
            {"doc_id": doc_id, "text": text, "lang": lang, "source": lang}
            for doc_id, (text, lang) in input_rows
        ],
    )

    remaining_ids = set(range(35))
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, data_dir))
        assert docs.columns == DOCUMENTS_SCHEMA.names
        dropped_ids_by_stage.append(
            remaining_ids - (remaining_ids := {row.doc_id for row in docs.collect()})
        )
    assert dropped_ids_by_stage == [{30}, {31}, {33}, {34}]
    assert docs.filter("doc_id = 32").select("text", "n_chars").first() == (
        unique_line,
        len(unique_line),
    )
    counts_by_source = dict(
        corpus_pipeline.mix_to_weights(spark, docs, data_dir)
        .groupBy("source")
        .count()
        .collect()
    )
    assert counts_by_source == {"north": 32, "south": 15}


def test_near_duplicate_is_fully_excluded_from_mix(spark, tmp_path):
    rng = Random(24)
    texts = ["\n".join(generate_text(rng, 40) for _ in range(6)) for _ in range(12)]
    near_duplicate = f"{texts[0]}\n{generate_text(rng, 20)}"
    text_with_quote = f"{texts[1].splitlines()[0]}\n{generate_text(rng, 80)}"
    input_rows = [
        {"doc_id": doc_id, "text": text, "lang": "north"}
        for doc_id, text in enumerate([*texts, text_with_quote, near_duplicate])
    ]
    table(spark, input_rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(
        [(0, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    actual = {
        row.doc_id: row.text
        for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert actual == dict(enumerate([*texts, text_with_quote.splitlines()[1]]))


@pytest.mark.parametrize("name", STAGES)
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, data_dir, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(23), 50_000)]
    input_rows = [
        {"doc_id": doc_id, "text": text, "lang": "north"}
        for doc_id, text in enumerate(texts)
    ] * 2 + [{}]
    extra_columns = [
        "score",
        "lang_pred",
        "n_removed",
        "kept",
        "contaminated",
        "size",
        "copies",
        "copy",
        "doc",
        "a.b",
    ]
    docs = table(spark, input_rows).withColumns(
        dict.fromkeys(extra_columns, F.lit("given"))
    )
    actual = STAGES[name](spark, docs, data_dir).collect()
    assert texts[-1] in [row.text for row in actual]
    assert all(row[column] == "given" for row in actual for column in extra_columns)


def test_language_filter_on_unlabelled_corpus_drops_only_documents_without_letters(
    spark, data_dir
):
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, documents(spark, ["some words", "1 + 1", None]), data_dir
    )
    assert collect_sorted(filtered_df, "text") == [("some words",)]


def test_empty_corpus_returns_empty_mix(spark, data_dir):
    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert (mixed_df.columns, mixed_df.count()) == (
        [*DOCUMENTS_SCHEMA.names, "copy"],
        0,
    )
