"""Per-language collocation extraction from exact n-gram counts over the whole corpus.

Texts are parsed into overlapping chunks (``prefix_free``), which are deduplicated into a *dictionary* of chunks and
frequencies. All counting runs on the dictionary, so a passage costs the same however often it is repeated.

Most n-grams are rare, and shuffling their text would move many times the corpus size. Two passes therefore aggregate
packed hash counts of eight bytes each: first for unigrams and bigrams, then for longer n-grams whose bigrams are all
frequent. Hash collisions can only overcount. A final pass counts the candidate n-grams by text, so the result is exact.

A-Z is lowercased. Null text is treated as empty, a null ``lang`` becomes ``und``, duplicate rows are all counted, other
columns are ignored, and empty input yields no rows. A task needs about 30 times the size of its longest text in memory.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import checkpointed
from tillhouse.llm.language import UNDETERMINED
from tillhouse.llm.prefix_free import (
    COUNT_BITS,
    MAX_PACKED_COUNT,
    NgramBatch,
    merge_phrase_counts,
    merge_packed_counts,
    assign_key_ranges,
    parse_chunks,
)
from tillhouse.llm.texts import to_list_array, blocks, find_run_starts, batch_by_size
from tillhouse.operators.joins import lookup_join

NgramSelector = Callable[[NgramBatch], Iterable[tuple[int, np.ndarray]]]
KeyFilter = Callable[[np.ndarray], np.ndarray]

# Scores are Dice coefficients scaled to integer millionths.
SCORE_SCALE = 1_000_000

# Per-task limits: dictionary bytes processed per batch, and exact counts buffered before a flush.
MAX_BATCH_BYTES = 4 << 20
MAX_BUFFERED_COUNTS = 1 << 19

# Counts are shuffled by hash range: one range per WORDS_PER_RANGE dictionary words, and at least MIN_RANGES.
WORDS_PER_RANGE = 1 << 20
MIN_RANGES = 512

# Min and max Bloom filter size in 64-bit rows (2 to 32 MB). An undersized filter only yields more false positives.
SIEVE_ROWS = (1 << 18, 1 << 22)
_BLOOM_HASH_SHIFTS = (30, 36, 42)

# Number of salt buckets per language in the first stage of the top-N ranking.
FREQUENCY_LEVELS = 256


def find_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    subsumption_ratio: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Find and score every ``lang`` and ``phrase`` of 2 to ``max_words`` words that occurs ``a >= min_count`` times.

    Splitting a phrase in two gives parts that occur ``l`` and ``r`` times, and a ``score`` of ``2a / (l + r)`` in integer
    millionths. The lowest-scoring split is used, the leftmost on ties. ``n`` is the language's total word count. A phrase
    is dropped if a longer frequent phrase containing it accounts for at least ``subsumption_ratio`` of its occurrences.
    """
    dictionary = chunk_dictionary(docs, max_words)
    counts = find_frequent_phrases(dictionary, max_words, min_count)
    phrases = counts.selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    )
    word_totals = dictionary.groupBy("lang").agg(F.expr("sum(owned * frequency) AS n"))
    scored_df = _find_weakest_splits(
        _drop_subsumed_phrases(phrases.filter("size(words) > 1"), subsumption_ratio),
        counts,
    )
    return scored_df.join(checkpointed(word_totals), "lang").select(
        "lang", "phrase", "a", "l", "r", "n", "score"
    )


def get_top_collocations(collocations: DataFrame, top: int = 2000) -> DataFrame:
    """Return the ``top`` phrases per language with a ``rank``, by score and count descending, then phrase byte order."""

    def top_per_group(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        return df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top
        )

    salted_df = collocations.withColumn(
        "heat", F.pmod(F.xxhash64("phrase"), F.lit(FREQUENCY_LEVELS))
    )
    ranked_df = top_per_group(top_per_group(salted_df, "lang", "heat"), "lang")
    return ranked_df.select(
        "lang", F.col("rank").cast("long"), *collocations.drop("lang", "rank").columns
    )


def chunk_dictionary(
    docs: DataFrame, max_words: int = 4, spacing: int = 16
) -> DataFrame:
    """Return each distinct ``lang``, ``chunk`` and ``owned`` word count, with its ``frequency`` in the parsed corpus.

    Within a long text segment, each chunk owns about ``spacing`` words.
    """

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, block in blocks(batch["text"]):
                text_indices, chunks, owned = parse_chunks(
                    block.lowered(), max_words - 1, spacing
                )
                yield pa.record_batch(
                    {
                        "lang": batch["lang"].take(offset + text_indices),
                        "chunk": chunks,
                        "owned": owned,
                    }
                )

    texts = docs.selectExpr(
        f"coalesce(string(lang), '{UNDETERMINED}') AS lang", "string(text) AS text"
    )
    chunks = texts.mapInArrow(split_into_chunks, "lang string, chunk binary, owned int")
    return checkpointed(
        chunks.groupBy(chunks.columns).agg(F.count("*").alias("frequency"))
    )


def find_frequent_phrases(
    dictionary: DataFrame, max_words: int = 4, min_count: int = 30
) -> DataFrame:
    """Return ``lang``, ``phrase`` and exact ``count >= min_count`` for n-grams of 1 to ``max_words`` words."""
    num_ranges = max(
        MIN_RANGES, (dictionary.agg(F.sum("owned")).first()[0] or 0) // WORDS_PER_RANGE
    )

    def select_short_ngrams(ngrams: NgramBatch) -> list[tuple[int, np.ndarray]]:
        return [(length, ngrams.positions(length)) for length in (1, 2)]

    short_ngram_filter = _build_bloom_filter(
        _find_frequent_keys(dictionary, select_short_ngrams, num_ranges, min_count)
    )

    def select_long_ngrams(ngrams: NgramBatch) -> list[tuple[int, np.ndarray]]:
        frequent_bigrams = short_ngram_filter(ngrams.keys(2))
        return [
            (length, ngrams.positions(length, frequent_bigrams))
            for length in range(3, max_words + 1)
        ]

    prefilters = [(select_short_ngrams, short_ngram_filter)]
    if max_words > 2:
        prefilters.append(
            (
                select_long_ngrams,
                _build_bloom_filter(
                    _find_frequent_keys(
                        dictionary, select_long_ngrams, num_ranges, min_count
                    )
                ),
            )
        )
    return _count_phrases_exactly(dictionary, prefilters, num_ranges, min_count)


def _count_phrases_exactly(
    dictionary: DataFrame,
    prefilters: list[tuple[NgramSelector, KeyFilter]],
    num_ranges: int,
    min_count: int,
) -> DataFrame:
    """Count by text the n-grams from each selector that pass its Bloom filter, and keep the frequent ones.

    Nearly every task sees every frequent phrase, so partial counts are shuffled as one row per range, not per phrase.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            ngrams.counts(
                length,
                positions[key_filter(ngrams.keys(length, positions))],
                num_ranges,
            )
            for ngrams in _iter_ngram_batches(batches)
            for selector, key_filter in prefilters
            for length, positions in selector(ngrams)
        )
        for buffered_counts in batch_by_size(partial_counts, MAX_BUFFERED_COUNTS, len):
            for counts in (
                merge_phrase_counts(pa.concat_tables(buffered_counts))
                .sort_by("range")
                .to_batches()
            ):
                range_ids = counts["range"].to_numpy()
                run_starts = find_run_starts(range_ids)
                packed = to_list_array(
                    counts.drop_columns("range").to_struct_array(),
                    np.diff(run_starts, append=len(range_ids)),
                )
                yield pa.record_batch(
                    {"range": range_ids[run_starts], "counts": packed}
                )

    def merge_partial_counts(table: pa.Table) -> pa.Table:
        counts = merge_phrase_counts(
            pa.Table.from_struct_array(pc.list_flatten(table["counts"]))
        )
        return counts.filter(pc.greater_equal(counts["count"], min_count))

    schema_ddl = "lang string, phrase binary, count long"
    by_range = dictionary.mapInArrow(
        compute_partial_counts, f"range long, counts array<struct<{schema_ddl}>>"
    ).groupBy("range")
    return checkpointed(
        by_range.applyInArrow(merge_partial_counts, schema_ddl).withColumn(
            "phrase", F.col("phrase").cast("string")
        )
    )


def _iter_ngram_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[NgramBatch]:
    return (
        NgramBatch(pa.concat_batches(batch_group))
        for batch_group in batch_by_size(batches, MAX_BATCH_BYTES)
    )


def _find_frequent_keys(
    dictionary: DataFrame, selector: NgramSelector, num_ranges: int, min_count: int
) -> DataFrame:
    """Return each hash ``key`` whose n-grams, among those from ``selector``, total at least ``min_count`` occurrences."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ngrams in _iter_ngram_batches(batches):
            key_counts = merge_packed_counts(
                np.concatenate(
                    [ngrams.tallies(*selection) for selection in selector(ngrams)]
                )
            )
            range_ids = assign_key_ranges(key_counts >> COUNT_BITS, num_ranges)
            run_starts = find_run_starts(range_ids)
            offsets = (
                np.append(run_starts, len(key_counts)) * key_counts.itemsize
            ).astype(np.int32)
            packed = pa.Array.from_buffers(
                pa.binary(),
                len(run_starts),
                [None, *map(pa.py_buffer, (offsets, key_counts))],
            )
            yield pa.record_batch({"range": range_ids[run_starts], "tallies": packed})

    def merge_partial_counts(table: pa.Table) -> pa.Table:
        key_counts = merge_packed_counts(
            np.frombuffer(b"".join(table["tallies"].to_pylist()), np.uint64)
        )
        frequent = key_counts[
            key_counts & MAX_PACKED_COUNT >= min(min_count, MAX_PACKED_COUNT)
        ]
        return pa.table({"key": (frequent >> COUNT_BITS).astype(np.int64)})

    by_range = dictionary.mapInArrow(
        compute_partial_counts, "range long, tallies binary"
    ).groupBy("range")
    return checkpointed(by_range.applyInArrow(merge_partial_counts, "key long"))


def _build_bloom_filter(keys: DataFrame) -> KeyFilter:
    """Build and broadcast a Bloom filter sized for ``keys``. It allows false positives but no false negatives."""
    num_rows = int(np.clip(1 << (keys.count() // 4).bit_length(), *SIEVE_ROWS))
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    nonzero_rows = (
        keys.groupBy(F.expr(f"int(key & {num_rows - 1}) AS row"))
        .agg(F.expr(f"bit_or({mask_sql}) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(num_rows, np.int64)
    bitset[nonzero_rows["row"].to_numpy()] = nonzero_rows["bits"].to_numpy()
    broadcast_bitset = keys.sparkSession.sparkContext.broadcast(bitset.view(np.uint64))

    def might_contain(probe_keys: np.ndarray) -> np.ndarray:
        masks = np.bitwise_or.reduce(
            [np.uint64(1) << (probe_keys >> shift & 63) for shift in _BLOOM_HASH_SHIFTS]
        )
        return (
            broadcast_bitset.value[(probe_keys & num_rows - 1).view(np.int64)] & masks
            == masks
        )

    return might_contain


def _drop_subsumed_phrases(candidates: DataFrame, ratio: Fraction) -> DataFrame:
    subphrases_sql = """flatten(transform(sequence(2, size(words) - 1), length ->
        transform(sequence(1, size(words) - length + 1), first -> array_join(slice(words, first, length), ' '))))"""
    subphrases = candidates.filter("size(words) > 2").selectExpr(
        "lang", f"explode({subphrases_sql}) AS phrase", "a"
    )
    max_parent_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    is_subsumed = f"{_widen_count_sql('longer')} * {ratio.denominator} >= {_widen_count_sql('a')} * {ratio.numerator}"
    return candidates.join(max_parent_counts, ["lang", "phrase"], "left").filter(
        f"longer IS NULL OR NOT {is_subsumed}"
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Find each phrase's lowest-scoring split. One join looks up both parts; Spark handles the skew from common words."""
    parts = candidates.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS cut"
    ).selectExpr(
        "lang",
        "phrase",
        "a",
        "cut",
        """stack(2, true, substring_index(phrase, ' ', cut), false, substring_index(phrase, ' ', cut - size(words)))
           AS (is_left, part)""",
    )
    part_counts = lookup_join(
        parts, counts.withColumnRenamed("phrase", "part"), ["lang", "part"]
    )
    splits = part_counts.groupBy("lang", "phrase", "a", "cut").agg(
        F.expr("max(if(is_left, count, 0)) AS l"),
        F.expr("max(if(is_left, 0, count)) AS r"),
    )
    scored_df = splits.withColumn(
        "score",
        F.expr(
            f"{_widen_count_sql('a')} * {2 * SCORE_SCALE} div ({_widen_count_sql('l')} + r)"
        ),
    )
    weakest_splits = scored_df.groupBy("lang", "phrase", "a").agg(
        F.expr("min(struct(score, cut, l, r)) AS weakest")
    )
    return weakest_splits.select("lang", "phrase", "a", "weakest.*")


def _widen_count_sql(count: str) -> str:
    """Return SQL that casts a count to decimal, so that products stay exact beyond 64 bits."""
    return f"CAST({count} AS decimal(20,0))"
