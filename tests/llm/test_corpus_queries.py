"""Validate the corpus queries on sample data against reference SQL, brute-force results or held-out labels."""

import zlib
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_equals_sql
from tests.llm import brute_force
from tillhouse.llm import queries


@pytest.fixture(scope="module")
def data_dir(test_data):
    return test_data / "sf0.01"


def read_column_by_key(data_dir, table: str, column: str, key: str = "doc_id") -> dict:
    return dict(
        zip(
            *pq.read_table(data_dir / f"{table}.parquet", columns=[key, column])
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize(
    "name", ["repeated_passages", "benchmark_overlap", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, test_data, name):
    result = getattr(queries, name)(spark, str(test_data / "sf0.001")).toArrow()
    assert_equals_sql(result, queries.get_expected_sql(name), test_data / "sf0.001")


@pytest.mark.parametrize("name", ["archived_pages", "top_collocations"])
def test_query_matches_reference_sql_on_larger_sample(spark, data_dir, name):
    result = getattr(queries, name)(spark, str(data_dir)).toArrow()
    assert result.num_rows > 100
    assert_equals_sql(result, queries.get_expected_sql(name), data_dir)


def test_embedding_codes(spark, data_dir):
    vectors, labels = (
        read_column_by_key(data_dir, "embeddings", column, "vec_id")
        for column in ("embedding", "label")
    )
    codebooks, codes = brute_force.compute_pq_codes(
        [vectors[vec_id] for vec_id in sorted(vectors)]
    )
    codes_by_id = dict(zip(sorted(vectors), codes))
    error_by_label = {
        label: sum(
            codes_by_id[vec_id][1] for vec_id in codes_by_id if labels[vec_id] == label
        )
        for label in set(labels.values())
    }
    digest = brute_force.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    )
    expected = [
        (vec_id, code.hex(), error, error_by_label[labels[vec_id]], digest)
        for vec_id, (code, error) in codes_by_id.items()
    ]
    assert (
        sorted(map(tuple, queries.embedding_codes(spark, data_dir).collect()))
        == expected
    )


def test_page_articles(spark, data_dir):
    pages = read_column_by_key(data_dir, "pages", "html", "page_id")
    actual = queries.page_articles(spark, data_dir).collect()
    expected = [
        (page_id, brute_force.ArticleParser(page or "").text)
        for page_id, page in sorted(pages.items())
    ]
    assert sorted((row.page_id, row.text) for row in actual) == expected
    assert all(
        row.n_chars == len(row.text)
        and "©" not in row.text
        and "track(" not in row.text
        for row in actual
    )
    assert all(row.text for row in actual if "</article>" in (pages[row.page_id] or ""))


def test_document_quality(spark, data_dir):
    texts = read_column_by_key(data_dir, "documents", "text")
    quality_labels = read_column_by_key(data_dir, "labels", "quality")
    actual = queries.document_quality(spark, data_dir).collect()
    assert {row.doc_id: row[1:6] for row in actual} == {
        doc_id: brute_force.compute_quality_counts(texts[doc_id]) for doc_id in texts
    }
    is_correct = [
        row.kept == quality_labels[row.doc_id]
        for row in actual
        if row.doc_id in quality_labels and not row.base_failed
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_deduplicated_lines(spark, test_data):
    expected = brute_force.without_similar_lines(
        read_column_by_key(test_data / "sf0.001", "documents", "text"), Fraction(4, 5)
    )
    actual = queries.deduplicated_lines(spark, test_data / "sf0.001").collect()
    assert {row.doc_id: row.text for row in actual} == expected


def test_source_mix(spark, data_dir):
    actual = queries.source_mix(spark, data_dir).collect()
    assert sum(row.taken for row in actual) == pytest.approx(
        1.5 * sum(row.size for row in actual), rel=0.01
    )


def test_document_languages(spark, data_dir):
    languages = read_column_by_key(data_dir, "documents", "lang")
    actual = queries.document_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in languages
    }
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in actual if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_personal_data(spark, data_dir):
    texts = read_column_by_key(data_dir, "documents", "text")
    for row in queries.personal_data(spark, data_dir).collect():
        matches = brute_force.find_pattern_matches(texts.pop(row.doc_id))
        expected_spans = [":".join(map(str, match)) for match in matches]
        assert row.base_sha256 == brute_force.sha256(",".join(expected_spans).encode())
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(matches)
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
    assert not texts


def test_document_toxicity(spark, test_data):
    toxicity_labels = read_column_by_key(test_data / "sf0.1", "labels", "toxic")
    actual = queries.document_toxicity(spark, test_data / "sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual
    )
    outcomes = [
        (row.predicted, toxicity_labels[row.doc_id])
        for row in actual
        if row.held_out and row.doc_id in toxicity_labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (0, 1), (1, 0)]
    )
    assert true_positives >= 0.85 * (
        true_positives + max(false_negatives, false_positives)
    )
