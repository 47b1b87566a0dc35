"""Contract tests: every operator must handle nulls, duplicate rows, column name collisions and empty tables."""

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.line_dedup import remove_similar_lines
from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.near_dedup import group_near_duplicates
from tillhouse.llm.pii import find_pii, train_pii_model
from tillhouse.llm.quality import BASE_COUNTS, apply_quality_rules, learn_quality_rules
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_model

INTERNAL_COLUMN_NAMES = "doc version words label rate plan counts first node digest anchor start place copy _word _bits".split()


def labels(docs):
    return docs.selectExpr(
        "doc_id", "int(doc_id % 2) AS quality", "int(doc_id % 2) AS toxic"
    )


OPERATORS = {
    "quality": (
        lambda docs: apply_quality_rules(docs, learn_quality_rules(docs, labels(docs))),
        [*BASE_COUNTS, "base_failed", "kept", "rule"],
    ),
    "lines": (remove_similar_lines, ["n_lines", "n_removed"]),
    "mixing": (
        lambda docs: plan_mix(docs, (3, 1, 2)),
        ["size", "source_size", "target", "copies", "taken"],
    ),
    "language": (
        lambda docs: identify_languages(docs, train_language_model(docs, steps=5)),
        ["lang_pred", "score"],
    ),
    "repeats": (remove_repeats, ["removed", "remainder", "kept_text"]),
    "pii": (
        lambda docs: find_pii(docs, train_pii_model(docs, examples=100)),
        ["spans"],
    ),
    "contamination": (
        lambda docs: find_contamination(
            docs, docs.withColumn("item_id", F.col("doc_id")).filter("length(text) < 2")
        ),
        ["n_words", "n_hit", "item_ids", "contaminated"],
    ),
    "near duplicates": (group_near_duplicates, ["n_shingles", "component_id", "kept"]),
    "toxicity": (
        lambda docs: score_toxicity(
            docs, train_toxicity_model(docs, labels(docs), steps=2)
        ),
        ["score"],
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_extra_columns(spark, name):
    operator, output_columns = OPERATORS[name]
    input_rows = [
        {"doc_id": i, "text": text, "lang": "ab"[i % 2], "source": "s"}
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    input_rows += [*input_rows, {}, {"text": "no id"}]
    extra_columns = [*INTERNAL_COLUMN_NAMES, "a.b c"]
    result_df = operator(
        table(spark, input_rows).withColumns(
            dict.fromkeys([*extra_columns, *output_columns], F.lit("given"))
        )
    )

    assert sorted(result_df.columns) == sorted(
        ["doc_id", "text", "lang", "source", "n_chars", *extra_columns, *output_columns]
    )
    actual = result_df.collect()
    assert sorted(str(row.doc_id) for row in actual) == sorted(
        str(row.get("doc_id")) for row in input_rows
    )
    assert all(row[column] == "given" for row in actual for column in extra_columns)
    assert all(row[column] != "given" for row in actual for column in output_columns)
    assert all(actual.count(row) == 2 for row in actual if row.doc_id is not None)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_returns_empty_result(spark, name):
    operator, output_columns = OPERATORS[name]
    assert rows(operator(table(spark, [])), *output_columns) == []
