"""Remove near-duplicate lines with an exact set-similarity join (PPJoin; Xiao et al., 2008).

When each line's words are sorted in the same order, rarest first, two similar lines must share a word in their
prefixes, so only the prefixes are shuffled. Candidate pairs are pruned by a length filter, a positional filter and a
128-bit parity bitmap filter (Sandes et al., 2020). The filters produce no false negatives, and the remaining pairs are
verified against their full word sets.

One earlier match is enough to remove a line, so each line is first verified against its best candidate only. This
resolves a cluster of near-duplicates in linear time. Only unresolved lines are compared with all their candidates, in
buckets split by set size and additional words (``prefix_cells``) to avoid all-pairs comparison of templated lines.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    DOC_KEY,
    VERSION_BITS,
    WORD_PATTERN,
    ascii_lower,
    join_results,
    bind_once,
    checkpointed,
    join_texts,
    frees_its_scratch,
    select_keyed_texts,
)
from tillhouse.llm.prefix_cells import (
    gather,
    may_match,
    meetings,
    explode_prefix_entries,
    prefix_lengths,
)
from tillhouse.llm.rarity import TokenFrequencies, count_token_frequencies
from tillhouse.llm.texts import (
    Block,
    to_list_array,
    blocks,
    count_per_interval,
    enumerate_groups,
    find_run_starts,
    sorted_distinct,
)

# Maximum comparisons per prefix entry in the first pass. Lines in larger groups fall back to the full join.
MAX_NEIGHBOURS = 256
_BATCHES_PER_FILTER_PASS = 16

# Identifies and orders lines. ``place`` packs the line number into the high bits and the text version into the low bits.
LINE_KEY = ["doc", "place"]

_SKETCH_SCHEMA = "doc long, place long, size int, low long, high long, digest long, prefix array<int>"
_ENTRY_SCHEMA = "key long, doc long, place long, rest int, low long, high long"
_CANDIDATE_ENTRY_SCHEMA = f"{_ENTRY_SCHEMA}, token long, size long, has_more boolean, distance long, partner_doc long, partner_place long"


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, neighbours: int = MAX_NEIGHBOURS
) -> DataFrame:
    """Remove lines from ``text`` whose Jaccard similarity to an earlier line in the corpus is at least ``threshold``.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. They are compared as word sets after
    ASCII lowercasing, and always against the original input, so a removed line can still match later ones. Adds
    ``n_lines`` (the number of lines with words) and ``n_removed``.

    Lines without words are kept, and null text stays null. Rows with the same id and text count as one document and
    are not deduplicated against each other. Rows that share an id but differ in text have their lines ordered by line
    number, then by a hash. Texts and lines are never truncated, so memory use per task is about 30 times the size of
    its longest text.
    """
    similarity = Fraction(threshold).limit_denominator(1000)
    if not 0 < similarity <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return join_results(
        docs,
        _find_lines_to_keep(select_keyed_texts(docs), similarity, neighbours),
        _build_deduplicated_columns,
    )


@frees_its_scratch
def _find_lines_to_keep(
    texts: DataFrame, similarity: Fraction, neighbours: int
) -> DataFrame:
    """Return, per document, the ``numbers`` of the lines that match no earlier line."""
    token_frequencies = count_token_frequencies(texts.select("text"), _hash_words)
    sketches_df = texts.mapInArrow(
        partial(_sketch_lines, rarity=token_frequencies, similarity=similarity),
        _SKETCH_SCHEMA,
    )
    first_occurrence = F.min(F.struct(*LINE_KEY, "size", "high", "prefix")).alias(
        "line"
    )
    distinct_lines_df = checkpointed(
        sketches_df.groupBy("digest", "low")
        .agg(first_occurrence)
        .select("low", "line.*")
    )

    candidates_df = checkpointed(
        _find_candidate_entries(distinct_lines_df, similarity, neighbours)
    )
    word_sets_df = checkpointed(_get_word_sets(candidates_df, texts))
    candidates_by_line = candidates_df.filter("distance IS NOT NULL").groupBy(*LINE_KEY)
    best_candidates_df = candidates_by_line.agg(
        F.min(F.struct("distance", "partner_doc", "partner_place")).alias("best")
    )
    resolved_df = checkpointed(
        _verify_pairs(
            best_candidates_df.select(
                *LINE_KEY, "best.partner_doc", "best.partner_place"
            ),
            word_sets_df,
            similarity,
        )
    )
    duplicates_df = resolved_df.union(
        _verify_pairs(
            _find_candidate_pairs(
                candidates_df, resolved_df, distinct_lines_df, similarity
            ),
            word_sets_df,
            similarity,
        )
    )
    return _group_lines_by_document(
        distinct_lines_df.join(duplicates_df, LINE_KEY, "left_anti")
    )


def _hash_words(texts: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (
        block.lowered().hashes(*block.words()) for _, block in blocks(texts["text"])
    )


def _sketch_lines(
    batches: Iterator[pa.RecordBatch], rarity: TokenFrequencies, similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compute the word set size, parity bitmap, digest and prefix of each line that contains words."""
    for batch in batches:
        doc_ids = batch["doc"].to_numpy()
        versions = batch["version"].to_numpy()
        for offset, block in blocks(batch["text"]):
            line_ends = block.line_ends()
            line_indices, tokens = _sort_words_by_rarity(
                block.lowered(), line_ends, rarity
            )
            run_starts = find_run_starts(line_indices)
            line_indices = line_indices[run_starts]
            sizes = np.diff(run_starts, append=len(tokens))
            text_indices = block.owners(line_ends[line_indices])
            line_numbers = (
                line_indices - np.searchsorted(line_ends, block.starts)[text_indices]
            )

            bits = np.uint64(1) << (tokens >> 24 & 63)
            high_bits = bits * (tokens >> 30 & 1)
            lengths = prefix_lengths(sizes, similarity)
            run_indices, positions = enumerate_groups(lengths)
            yield pa.record_batch(
                {
                    "doc": doc_ids[offset + text_indices],
                    "place": line_numbers << VERSION_BITS
                    | versions[offset + text_indices],
                    "size": sizes.astype(np.int32),
                    "low": np.bitwise_xor.reduceat(bits ^ high_bits, run_starts).view(
                        np.int64
                    ),
                    "high": np.bitwise_xor.reduceat(high_bits, run_starts).view(
                        np.int64
                    ),
                    "digest": np.add.reduceat(tokens, run_starts).view(np.int64),
                    "prefix": to_list_array(
                        (tokens[run_starts[run_indices] + positions] >> 32).astype(
                            np.int32
                        ),
                        lengths,
                    ),
                }
            )


def _sort_words_by_rarity(
    block: Block, line_ends: np.ndarray, rarity: TokenFrequencies
) -> tuple[np.ndarray, np.ndarray]:
    """Return the line index and hash of each line's distinct words, sorted by line, frequency and hash."""
    starts, ends = block.words()
    encoded = pc.dictionary_encode(block.hashes(starts, ends))
    vocabulary = encoded.dictionary.to_numpy()
    order = np.argsort(vocabulary)
    order = order[np.argsort(rarity.of(vocabulary[order]), kind="stable")]
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    line_indices = np.repeat(
        np.arange(len(line_ends)), count_per_interval(starts, line_ends)
    )
    packed_pairs = sorted_distinct(
        line_indices << 32 | ranks[encoded.indices.to_numpy()]
    )
    return packed_pairs >> 32, vocabulary[order][packed_pairs & 0xFFFFFFFF]


def _find_candidate_entries(
    lines: DataFrame, similarity: Fraction, neighbours: int
) -> DataFrame:
    """Return the prefix entries that may produce a match. Range partitioning spreads hot tokens across tasks."""

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_PER_FILTER_PASS):
            yield _filter_prefix_entries(
                pa.concat_batches(batch_group), similarity, neighbours
            )

    # Pack token and size into one long so Spark uses radix sort instead of comparing rows.
    sort_key_expr = "shiftleft(bigint(token), 32) + size AS key"
    entries_df = explode_prefix_entries(lines, similarity).selectExpr(
        sort_key_expr, *LINE_KEY, "rest", "low", "high"
    )
    return (
        entries_df.repartitionByRange("key", *LINE_KEY)
        .sortWithinPartitions("key")
        .mapInArrow(filter_partition, _CANDIDATE_ENTRY_SCHEMA)
    )


def _filter_prefix_entries(
    entries: pa.RecordBatch, similarity: Fraction, neighbours: int
) -> pa.RecordBatch:
    """Keep the prefix entries that are in a candidate pair or have not been fully compared.

    ``entries`` must be sorted by token and size. Adds the earlier candidate with the smallest ``distance``, if any, and
    a ``has_more`` flag indicating that there may be other candidates.
    """
    keys = entries["key"].to_numpy()
    if (keys[neighbours:] == keys[:-neighbours]).any():
        # When a key has more entries than the limit, sort by line so each line's neighbours include earlier lines.
        entries = entries.sort_by([(name, "ascending") for name in ("key", *LINE_KEY)])
    keys, doc, place, rest, low, high = (
        column.to_numpy().astype(np.int64) for column in entries.columns
    )
    token = keys >> 32
    size = keys & 0xFFFFFFFF
    low = low.view(np.uint64)
    high = high.view(np.uint64)
    p, q = similarity.as_integer_ratio()
    range_start = np.searchsorted(keys, token << 32 | -(-size * p // q))
    range_end = np.searchsorted(
        keys, token << 32 | np.minimum(rest * (p + q) // p - size, size), "right"
    )
    range_end = np.minimum(range_end, np.arange(len(keys)))
    range_size = range_end - range_start
    # Entries for the first and last tokens may continue in another batch.
    is_incomplete = np.isin(
        token, np.unique(np.append(token[range_size > neighbours], token[[0, -1]]))
    )

    keep_mask = is_incomplete.copy()
    candidate_counts = np.zeros(len(keys), np.int64)
    best_candidate = np.full(len(keys), 1 << 62)
    probe_indices = np.arange(len(keys))
    for lag in range(1, min(neighbours, range_size.max()) + 1):
        probe_indices = probe_indices[range_size[probe_indices] >= lag]
        a = probe_indices
        b = range_end[probe_indices] - lag
        distance = np.bitwise_count(low[a] ^ low[b]).astype(
            np.int64
        ) + np.bitwise_count(high[a] ^ high[b])
        passes_filters = may_match(size[a] + size[b], rest[b], distance, similarity)
        a, b = a[passes_filters], b[passes_filters]
        later_indices = np.where(
            (doc[a] > doc[b]) | (doc[a] == doc[b]) & (place[a] > place[b]), a, b
        )
        keep_mask[a] = keep_mask[b] = True
        np.add.at(candidate_counts, later_indices, 1)
        np.minimum.at(
            best_candidate,
            later_indices,
            distance[passes_filters] << 32 | a + b - later_indices,
        )

    best_candidate = best_candidate[keep_mask]
    has_no_candidate = candidate_counts[keep_mask] == 0
    return (
        entries.filter(keep_mask)
        .append_column("token", pa.array(token[keep_mask]))
        .append_column("size", pa.array(size[keep_mask]))
        .append_column(
            "has_more", pa.array((is_incomplete | (candidate_counts > 1))[keep_mask])
        )
        .append_column(
            "distance", pa.array(best_candidate >> 32, mask=has_no_candidate)
        )
        .append_column(
            "partner_doc",
            pa.array(doc[best_candidate & 0xFFFFFFFF], mask=has_no_candidate),
        )
        .append_column(
            "partner_place",
            pa.array(place[best_candidate & 0xFFFFFFFF], mask=has_no_candidate),
        )
    )


def _find_candidate_pairs(
    candidates_df: DataFrame,
    resolved_df: DataFrame,
    lines: DataFrame,
    similarity: Fraction,
) -> DataFrame:
    """Pair each candidate line not in ``resolved_df`` with every earlier line that passes all filters."""
    flagged_df = candidates_df.join(
        resolved_df.withColumn("is_settled", F.lit(True)), LINE_KEY, "left"
    )
    is_unresolved_expr = (
        "(has_more OR distance IS NOT NULL) AND is_settled IS NULL AS asks"
    )
    entries_df = flagged_df.selectExpr(
        *LINE_KEY, "token", "size", "rest", "low", "high", is_unresolved_expr
    )
    distance = F.expr("bit_count(low ^ other.low) + bit_count(high ^ other.high)")
    return (
        meetings(gather(entries_df, lines, LINE_KEY, similarity), LINE_KEY)
        .filter("other.doc < doc OR other.doc = doc AND other.place < place")
        .filter(
            may_match(
                F.expr("size + other.size"),
                F.expr("bigint(least(rest, other.rest))"),
                distance,
                similarity,
            )
        )
        .selectExpr(
            *LINE_KEY, "other.doc AS partner_doc", "other.place AS partner_place"
        )
        .distinct()
    )


def _group_lines_by_document(lines: DataFrame) -> DataFrame:
    """Collect the line numbers of the given lines into a ``numbers`` array per document."""
    version = (F.col("place") % (1 << VERSION_BITS)).alias("version")
    return lines.groupBy("doc", version).agg(
        F.collect_set(F.shiftright("place", VERSION_BITS).cast("int")).alias("numbers")
    )


def _get_word_sets(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the distinct ``words`` of each of the given lines."""

    def select_lines(all_lines: Column) -> Column:
        return F.transform(
            "numbers",
            lambda line_number: F.struct(
                line_number.alias("number"), all_lines[line_number].alias("line")
            ),
        )

    line_texts_df = join_texts(_group_lines_by_document(lines), texts).select(
        *DOC_KEY, F.inline(bind_once(F.split("text", "\n"), select_lines))
    )
    return line_texts_df.select(
        "doc",
        (
            F.shiftleft(F.col("number").cast("long"), VERSION_BITS) + F.col("version")
        ).alias("place"),
        F.array_distinct(
            F.regexp_extract_all(ascii_lower("line"), F.lit(WORD_PATTERN), 0)
        ).alias("words"),
    )


def _verify_pairs(
    pairs_df: DataFrame, words: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the keys of lines whose exact Jaccard similarity to their paired line meets the threshold."""
    partner_key = ["partner_doc", "partner_place"]
    p, q = similarity.as_integer_ratio()
    return (
        pairs_df.join(words, LINE_KEY)
        .join(words.toDF(*partner_key, "others"), partner_key)
        .filter(
            f"size(array_intersect(words, others)) * {p + q}L >= (size(words) + size(others)) * {p}L"
        )
        .select(*LINE_KEY)
    )


def _build_deduplicated_columns(kept: Column) -> Column:
    """Build a document's output columns, keeping only the lines in ``kept.numbers`` and lines without words."""
    line_numbers = F.coalesce(kept.numbers, F.array())

    def deduplicate_lines(lines: Column) -> Column:
        blank_line_numbers = F.array_compact(
            F.transform(
                lines,
                lambda line, line_number: F.when(
                    ~line.rlike(WORD_PATTERN), line_number
                ),
            )
        )

        def build_result(retained_line_numbers: Column) -> Column:
            n_removed = (F.size(lines) - F.size(retained_line_numbers)).cast("long")
            text = F.array_join(
                F.transform(
                    retained_line_numbers, lambda line_number: lines[line_number]
                ),
                "\n",
            )
            return F.struct(
                F.when(F.col("text").isNotNull(), text).alias("text"),
                (F.size(line_numbers) + n_removed).alias("n_lines"),
                n_removed.alias("n_removed"),
            )

        return bind_once(
            F.sort_array(F.concat(line_numbers, blank_line_numbers)), build_result
        )

    return bind_once(
        F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n"),
        deduplicate_lines,
    )
