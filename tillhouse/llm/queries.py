"""Queries that run each corpus operator with its production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label), each stored
as ``<name>.parquet``. DuckDB reference queries for the exact results are in ``sql/``.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.archives import (
    mark_revisits,
    build_response_records,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tillhouse.llm.collocations import get_top_collocations, find_collocations
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.frames import checkpointed
from tillhouse.llm.html_text import extract_articles
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.line_dedup import remove_similar_lines
from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.near_dedup import SimilarityConfig, group_near_duplicates
from tillhouse.llm.pii import find_pii, train_pii_model
from tillhouse.llm.pii_patterns import PATTERN_KINDS
from tillhouse.llm.quality import BASE_COUNTS, apply_quality_rules, learn_quality_rules
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tillhouse.llm.vector_codes import encode_vectors, train_codebooks
from tillhouse.session import new_scratch_folder

# Assigned round-robin to the sources in code-point order.
SOURCE_WEIGHTS = (3, 1, 2)
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_expected_sql(query_name: str) -> str:
    """Return the DuckDB reference SQL that produces the same rows as the named query."""
    return (Path(__file__).parent / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in characters."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and the rules learned from quality labels."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    return evaluated.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "rule")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that share at least 80% of their words with an earlier line."""
    docs = read_table(spark, data_dir, "documents")
    return remove_similar_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word contribution to a mix of 150% of the corpus, with at most two epochs per source."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(1, of=3)
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return each document's removal statistics and remaining ``text``."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(remainder, 256) AS kept_sha256",
        "kept_text AS text",
    )
    return deduplicated.withColumn(
        "removed_share", F.expr("n_removed / greatest(n_bytes, 1)")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII pattern match counts and digest, all spans as ``kind:start:end``, and their count."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(matches, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    matches = F.filter("spans", lambda span: span.by_pattern)
    return find_pii(docs, train_pii_model(docs)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking those that share at least 80% of their word bigrams."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A quarter of the documents are ``held_out`` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite vector's 16-byte code in hex, its error, its label's total error and the codebook digest."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(vectors)
    encoded = checkpointed(
        encode_vectors(vectors, codebooks).select("vec_id", "code", "error", "label")
    )
    totals = checkpointed(
        encoded.groupBy(F.col("label").alias("group")).agg(
            F.try_sum("error").alias("label_error")
        )
    )
    return encoded.join(totals, F.expr("label <=> group")).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks.sha256()}' AS codebooks_sha256",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through web archives, storing duplicate payloads of 100 bytes or more as revisit records."""
    archive_dir = new_scratch_folder(spark)
    write_archives(
        mark_revisits(build_response_records(read_table(spark, data_dir, "pages"))),
        archive_dir,
    )
    resolved = resolve_revisits(
        read_archives(spark, archive_dir).drop("http_head", "payload")
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 most cohesive phrases of two to four words that occur at least 30 times."""
    return get_top_collocations(
        find_collocations(read_table(spark, data_dir, "documents"))
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. A null ID belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
