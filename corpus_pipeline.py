"""Training corpus pipeline: language filtering, line dedup, near dedup, decontamination and source mixing.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages but the last
preserve the input columns. The first stage drops null and empty texts, but every stage handles them, as well as nulls
in other columns, duplicate rows, arbitrarily named extra columns and empty input. Tie-breaking follows the underlying
operators. Texts are never truncated, so a task needs about 30 times the size of its longest text in memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.frames import frees_its_scratch
from tillhouse.llm.language import (
    LETTER_PATTERN,
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from tillhouse.llm.line_dedup import remove_similar_lines
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_dedup import (
    drop_near_duplicates,
    drop_duplicates_by_original_text,
)
from tillhouse.llm.queries import SOURCE_WEIGHTS, read_table

# Low enough to retain a text that is evenly split between two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and drop documents that it cannot identify or that have no letters.

    If no document has a ``lang`` label, there is no training data and only documents without letters are dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER_PATTERN))
    predictions_df = identify_languages(_alias_passthrough_columns(docs), model)
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions_df.filter(is_identified).select(*_restore_original_columns(docs))


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents that lose every line and recompute ``n_chars``."""
    deduplicated_df = remove_similar_lines(_alias_passthrough_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    return deduplicated_df.select(*_restore_original_columns(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (5-word shingles, Jaccard >= 0.8).

    Line dedup reduces a near-duplicate to its differing lines, which no longer match anything. Documents are therefore
    deduplicated first by their original text in the ``documents`` table, then by their current text.
    """
    return drop_near_duplicates(
        drop_duplicates_by_original_text(docs, read_table(spark, sf_dir, "documents"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words."""
    flagged_df = find_contamination(
        _alias_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select(
        *_restore_original_columns(docs)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights, adding a per-document ``copy`` index.

    If the input already has a ``copy`` column, it is preserved and the index is named ``mix_copy``.
    """
    copy_column = "copy"
    while copy_column in map(str.lower, docs.columns):
        copy_column = f"mix_{copy_column}"
    return mix_sources(_alias_passthrough_columns(docs), SOURCE_WEIGHTS).select(
        *_restore_original_columns(docs), F.col("copy").alias(copy_column)
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_similar_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents`` in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = frees_its_scratch(stage)(spark, docs, sf_dir)
    return docs


_OPERATOR_INPUTS = ("doc_id", "text", "source")


def _get_column_aliases(docs: DataFrame) -> list[str]:
    return [
        name if name in _OPERATOR_INPUTS else f"given_{name.encode().hex()}"
        for name in docs.columns
    ]


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias the columns that no operator reads, so that output columns of the same name cannot overwrite them."""
    return docs.toDF(*_get_column_aliases(docs))


def _restore_original_columns(docs: DataFrame) -> list:
    """Return a select list that reverses ``_alias_passthrough_columns`` and omits the columns an operator added."""
    return [
        F.col(alias).alias(name)
        for alias, name in zip(_get_column_aliases(docs), docs.columns)
    ]
