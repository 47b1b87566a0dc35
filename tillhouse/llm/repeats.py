"""Exact substring deduplication: remove long repeated byte strings from a corpus, using one suffix array per shard.

A suffix array only finds repeats within its shard, so the data is partitioned by content. The *anchor* (minimizer) of a
string is the smallest hash among its n-grams, so equal strings have equal anchors. Consecutive strings usually share an
anchor and are grouped into a *piece*. A piece with a unique anchor cannot contain a repeat, so its bytes are never
shuffled. Identical pieces are deduplicated and shuffled once, with an occurrence count.

Skewed anchors, whose pieces exceed the shard size, are split recursively: their pieces are treated as texts and
re-anchored on longer n-grams, up to the full string length. This bounds the shard size without dropping any data.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    DOC_KEY,
    join_results,
    bind_once,
    checkpointed,
    join_texts,
    select_keyed_texts,
)
from tillhouse.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tillhouse.llm.texts import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    Block,
    blocks,
    find_run_starts,
    sorted_distinct,
    find_true_runs,
)
from tillhouse.operators.joins import lookup_join, semi_join

# Target shard size; a shard can be up to twice as large. Suffix sorting needs about 80 times the shard size in memory.
SHARD_BYTES = 1 << 20

# A piece is keyed by the two halves of a 128-bit digest of its bytes.
PIECE_KEY = ["high", "low"]

_TILE_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)
_OCCURRENCE_SCHEMA = "doc long, version long, start int, size int, anchor long, copies long, recurs boolean, high long, low long"


def remove_repeats(
    docs: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of ``length`` UTF-8 bytes that occurs more than once.

    Occurrences may overlap or be in the same document, but never span documents. All occurrences are removed, including
    the first, so a duplicate row loses all its text unless it is shorter than ``length``.

    Adds ``removed`` (the maximal removed spans, as byte ``start`` and exclusive ``end``), ``remainder`` (the remaining
    text as binary, since a removal may split a character) and ``kept_text`` (the remainder with partial characters
    trimmed from the ends of each retained span). Both are empty for null text.

    Very long texts are split into pieces like any other; a task needs about 20 times the text's size in memory.
    """
    if not 8 <= length <= _TILE_SIZE:
        raise ValueError(f"The length must be between 8 and {_TILE_SIZE} bytes.")
    texts = select_keyed_texts(docs).withColumns(
        {"text": F.col("text").cast("binary"), "copies": F.lit(1).cast("long")}
    )
    gram_sizes = sorted({max(8, length * percent // 100) for percent in (32, 92, 100)})
    merged_spans = checkpointed(
        _merge_spans(_find_repeated_spans(texts, length, gram_sizes, shard_bytes))
    )
    return join_results(docs, merged_spans, _remove_spans)


def _find_repeated_spans(
    texts: DataFrame, length: int, gram_sizes: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return possibly overlapping ``start``/``end`` spans of repeated substrings, counting each text ``copies`` times."""
    all_occurrences = checkpointed(
        texts.mapInArrow(
            partial(_split_into_pieces, length=length, gram=gram_sizes[0]),
            _OCCURRENCE_SCHEMA,
        )
    )
    repeated_anchors = (
        all_occurrences.groupBy("anchor")
        .agg(F.expr("sum(copies + int(recurs)) AS seen"))
        .filter("seen > 1")
    )
    occurrences = checkpointed(semi_join(all_occurrences, repeated_anchors, "anchor"))

    distinct_pieces = occurrences.groupBy("anchor", *PIECE_KEY, "size").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct(*DOC_KEY, "start")).alias("first"),
    )
    is_skewed = (F.sum("size") > shard_bytes) & F.lit(len(gram_sizes) > 1)
    anchors = distinct_pieces.groupBy("anchor").agg(is_skewed.alias("is_crowded"))
    pieces = checkpointed(lookup_join(distinct_pieces, anchors, ["anchor"]))

    shards = (
        _attach_piece_bytes(pieces.filter("NOT is_crowded"), texts)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    search_partition = partial(_search_shards, length=length, shard_bytes=shard_bytes)
    piece_spans = shards.mapInArrow(
        search_partition, "high long, low long, begin long, end long"
    )
    skewed_pieces = pieces.filter("is_crowded")
    if not skewed_pieces.isEmpty():
        skewed_texts = checkpointed(
            _attach_piece_bytes(skewed_pieces, texts).selectExpr(
                "high AS doc", "low AS version", "text", "copies"
            )
        )
        piece_spans = piece_spans.union(
            _find_repeated_spans(skewed_texts, length, gram_sizes[1:], shard_bytes)
        )
    return occurrences.join(piece_spans, PIECE_KEY).selectExpr(
        *DOC_KEY, "start + begin AS start", "start + end AS end"
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into pieces and yield one metadata row per piece, without its bytes."""
    for batch in batches:
        for offset, block in blocks(batch["text"]):
            if (block.ends - block.starts).max() < length:
                continue
            starts, ends, anchors, anchor_recurs = _find_piece_boundaries(
                block, length, gram
            )
            text_indices = block.owners(starts)
            rows = batch.select([*DOC_KEY, "copies"]).take(offset + text_indices)
            data = memoryview(block.data)
            digests = [
                xxhash.xxh3_128_digest(data[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                {
                    "doc": rows["doc"],
                    "version": rows["version"],
                    "start": (starts - block.starts[text_indices]).astype(np.int32),
                    "size": (ends - starts).astype(np.int32),
                    "anchor": anchors.view(np.int64),
                    "copies": rows["copies"],
                    "recurs": anchor_recurs,
                    "high": high,
                    "low": low,
                }
            )


def _find_piece_boundaries(
    block: Block, length: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's start, end and anchor, and whether the anchor occurs more than once in the piece."""
    tile_runs = [
        _find_anchor_runs(block, tile_start, length, gram)
        for tile_start in range(0, len(block.data) - length, _TILE_SIZE)
    ]
    run_starts, positions, anchors = map(np.concatenate, zip(*tile_runs))

    start_limits = np.maximum(block.ends - length + 1, block.starts)
    boundaries = sorted_distinct(
        np.concatenate([run_starts, block.starts, start_limits])
    )
    text_indices = block.owners(boundaries)
    in_bounds = np.flatnonzero(boundaries < start_limits[text_indices])
    starts = boundaries[in_bounds]
    ends = boundaries[in_bounds + 1]
    text_indices = text_indices[in_bounds]
    run_indices = np.searchsorted(run_starts, starts, "right") - 1
    positions = positions[run_indices]
    anchors = anchors[run_indices]

    # Periodic text repeats the same anchor, so emit one piece per bucket of 2 * length bytes instead of one per period.
    buckets = (starts - block.starts[text_indices]) // (2 * length)
    is_new_bucket = (np.diff(buckets) != 0) & (np.diff(positions) != 0)
    first_runs = np.flatnonzero(
        np.append(
            True, (np.diff(text_indices) != 0) | (np.diff(anchors) != 0) | is_new_bucket
        )
    )
    last_runs = np.append(first_runs[1:], len(starts)) - 1
    return (
        starts[first_runs],
        ends[last_runs] + length - 1,
        anchors[first_runs],
        positions[first_runs] != positions[last_runs],
    )


def _find_anchor_runs(
    block: Block, tile_start: int, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the substrings starting in a tile into runs by anchor; return run starts, anchor positions and hashes."""
    hashes = (
        block.eights[
            tile_start : min(tile_start + _TILE_SIZE + length, len(block.data)) - 8
        ]
        * GOLDEN_GAMMA
    )
    for step in _doubling_steps(8, gram):
        mixed = hashes[:-step] >> 29
        mixed ^= hashes[:-step]
        mixed *= MIX_MULTIPLIERS[0]
        mixed += hashes[step:]
        hashes = mixed
    window_minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, length - gram + 1):
        window_minima = np.minimum(window_minima[:-step], window_minima[step:])
    run_starts = find_run_starts(window_minima)
    positions = (window_minima[run_starts] & _POSITION_MASK).view(np.int64)
    return tile_start + run_starts, tile_start + positions, hashes[positions]


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window to ``target_width`` by combining it with a shifted copy of itself."""
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step


def _attach_piece_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each piece with its bytes in ``text``, extracted from its first occurrence."""
    piece_metadata = F.struct("anchor", *PIECE_KEY, "copies", "size", "first.start")
    pieces_by_doc = pieces.groupBy("first.doc", "first.version").agg(
        F.collect_list(piece_metadata).alias("pieces")
    )

    def extract_pieces(text: Column) -> Column:
        return F.transform(
            "pieces",
            lambda piece: piece.withField(
                "text", text.substr(piece.start + 1, piece.size)
            ),
        )

    pieces_with_text = join_texts(pieces_by_doc, texts).select(
        F.inline(bind_once(F.col("text"), extract_pieces))
    )
    return pieces_with_text.select("anchor", *PIECE_KEY, "copies", "text")


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack anchor-sorted pieces into shards without splitting an anchor, and search each shard for repeats."""
    pending = []
    for batch in batches:
        pieces = pa.concat_batches([*pending, batch])
        sizes = pc.binary_length(pieces["text"]).to_numpy()
        anchor_starts = find_run_starts(pieces["anchor"].to_numpy())
        shard_starts = anchor_starts[
            find_run_starts((np.cumsum(sizes) - sizes)[anchor_starts] // shard_bytes)
        ]
        for start, end in zip(shard_starts, shard_starts[1:]):
            yield _search_shard(pieces[start:end], length)
        pending = [pieces[shard_starts[-1] :]]
    for pieces in pending:
        yield _search_shard(pieces, length)


def _search_shard(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the spans of a shard's pieces that are covered by repeated substrings."""
    shard = Block(pieces["text"].to_pylist())
    suffix_array = build_suffix_array(shard.data)
    prefix_groups = np.cumsum(
        (compute_permuted_lcp(shard.data, suffix_array) < length).take(suffix_array)
    )

    # Weight each suffix by its piece's copy count, or by zero if the substring would run past the end of the piece.
    weights = np.column_stack(
        [np.minimum(pieces["copies"], 2), np.zeros(len(shard))]
    ).astype(np.int8)
    run_lengths = np.column_stack(
        [shard.ends - shard.starts - length + 1, np.full(len(shard), length)]
    )
    copies = np.repeat(weights.ravel(), run_lengths.ravel())
    is_repeated = np.empty(len(suffix_array), bool)
    is_repeated[suffix_array] = (
        np.bincount(prefix_groups, copies.take(suffix_array)) > 1
    )[prefix_groups]

    starts, ends = find_true_runs(is_repeated & (copies > 0))
    piece_indices = shard.owners(starts)
    return (
        pieces.select(PIECE_KEY)
        .take(piece_indices)
        .append_column("begin", pa.array(starts - shard.starts[piece_indices]))
        .append_column("end", pa.array(ends - shard.starts[piece_indices] + length - 1))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted ``runs`` array."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > previous_max_end)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy(*DOC_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("runs"))
    )


def _remove_spans(finding: Column) -> Column:
    removed_spans = F.coalesce(finding.runs, F.array())

    def build_result(text: Column) -> Column:
        starts = F.array_prepend(removed_spans.getField("end"), F.lit(0).cast("long"))
        ends = F.array_append(
            removed_spans.getField("start"), F.length(text).cast("long")
        )
        # Casting between binary and string preserves the bytes, and array_join only accepts strings.
        kept_parts = F.zip_with(
            starts,
            ends,
            lambda start, end: text.substr(start + 1, end - start).cast("string"),
        )
        valid_parts = F.transform(
            kept_parts,
            lambda part: F.btrim(
                F.make_valid_utf8(part), F.lit("\N{REPLACEMENT CHARACTER}")
            ),
        )
        remainder = F.array_join(kept_parts, "").cast("binary")
        kept_text = F.array_join(valid_parts, "")
        return F.struct(
            removed_spans.alias("removed"),
            remainder.alias("remainder"),
            kept_text.alias("kept_text"),
        )

    return bind_once(
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"), build_result
    )
