"""Detect and mask PII using validated regex patterns, plus a semi-Markov CRF for entities the patterns miss.

The model scores whole candidate spans by their shape, digit count, length and context. It adds coverage for local
phone numbers, mistyped card numbers, social security numbers, credentials, names and street addresses.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import semi_crf
from tillhouse.llm.frames import checkpointed, apply_arrow_udf, expand_struct
from tillhouse.llm.pii_examples import (
    GAZETTEER_CLASSES,
    PII_KINDS,
    STREET_SUFFIXES,
    split_into_excerpts,
    generate_labelled_examples,
)
from tillhouse.llm.pii_patterns import Span, find_pattern_spans
from tillhouse.llm.semi_crf import SLOT_BITS, Lattice, Segment, SemiCrf
from tillhouse.llm.texts import Block, count_per_interval, map_blocks, find_true_runs
from tillhouse.llm.training import sample_labelled_documents

# Maximum number of tokens in a model-predicted span. Pattern matches can be any length.
MAX_SPAN_TOKENS = 5

# Text is split into tokens on these characters, and a token's trailing full stop is dropped.
SEPARATORS = b" \t\n\v\f\r!\"#$%&'*,:;<=>?[]{|}"
_LOWER, _UPPER, _DIGIT, _AT, _DOT, _DASH, _BRACKET, _OTHER = (
    1 << bit for bit in range(8)
)

_STREET_SUFFIX_BYTES = tuple(suffix.encode() for suffix in STREET_SUFFIXES)

_TEXTS_PER_TASK = 500
_TILE_SIZE = 1 << 13
_CONTEXT_TOKENS = 2
_EXAMPLES_PER_BATCH = 48
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)


class Gazetteer(NamedTuple):
    """Hashes of the words known to the model and their class ids, which start at 2."""

    hashes: np.ndarray
    classes: np.ndarray


@dataclass(frozen=True)
class PiiModel:
    kinds: tuple[str, ...]
    cues: Gazetteer
    field: SemiCrf


def train_pii_model(
    docs: DataFrame,
    sample_size: int = 4_000,
    examples: int = 9_000,
    excerpt_words: int = 16,
    seed: int = 0,
) -> PiiModel:
    """Train on ``examples`` weakly labelled excerpts from at most ``sample_size`` documents; see ``pii_examples``."""
    return fit_pii_model(
        generate_labelled_examples(
            sample_excerpts(docs, sample_size, examples, excerpt_words), examples, seed
        )
    )


def sample_excerpts(
    docs: DataFrame, sample_size: int, count: int, excerpt_words: int
) -> list[str]:
    """Sample up to ``count`` distinct excerpts of ``excerpt_words`` words from anywhere in ``sample_size`` documents.

    Full texts are split on the executors. Excerpts with a pattern match make up at most a fifth of ``count``.
    """

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            excerpts = [
                excerpt
                for text in batch["text"].to_pylist()
                for excerpt in split_into_excerpts(text, excerpt_words)
            ]
            has_match = pa.array(
                [bool(find_pattern_spans(excerpt)) for excerpt in excerpts], pa.bool_()
            )
            yield pa.record_batch(
                {"excerpt": pa.array(excerpts, pa.string()), "has_match": has_match}
            )

    sample_df = sample_labelled_documents(
        docs, docs.select("doc_id", F.lit(0).alias("any")), "any", sample_size
    )
    texts = sample_df.select(F.make_valid_utf8("text").alias("text")).repartition(
        max(sample_size // _TEXTS_PER_TASK, 1)
    )
    excerpts_df = checkpointed(
        texts.mapInArrow(
            extract_excerpts, "excerpt string, has_match boolean"
        ).distinct()
    )
    shuffled_df = excerpts_df.withColumn("lot", F.xxhash64("excerpt")).orderBy("lot")
    sampled_rows = shuffled_df.filter("has_match").take(count // 5)
    sampled_rows += shuffled_df.filter("NOT has_match").take(count - len(sampled_rows))
    # Sampling depended on the high bits of the hash, so sort by the low bits to mix matching and non-matching rows.
    return [
        row.excerpt
        for row in sorted(sampled_rows, key=lambda row: row.lot & 0xFFFFFFFF)
    ]


def fit_pii_model(
    examples: Iterable[tuple[str, Sequence[Span]]],
    kinds: Sequence[str] = PII_KINDS,
    gazetteer_classes: Sequence[Sequence[str]] = GAZETTEER_CLASSES,
    epochs: int = 2,
) -> PiiModel:
    """Fit the model on short texts with gold spans. Words are represented by shape and first gazetteer class."""
    word_block = Block(
        [word.encode() for words in gazetteer_classes for word in words]
    ).lowered()
    class_ids = np.repeat(
        np.arange(len(gazetteer_classes)) + 2, list(map(len, gazetteer_classes))
    )
    gazetteer = Gazetteer(
        word_block.hashes(word_block.starts, word_block.ends), class_ids
    )
    batches = []
    for batch in batched(examples, _EXAMPLES_PER_BATCH):
        block = Block([text.encode() for text, _ in batch])
        tokens = _tokenize(block, gazetteer)
        if len(tokens.starts):
            batches.append(
                (
                    _build_lattice(tokens),
                    _get_gold_segments(batch, block, tokens, kinds),
                )
            )
    return PiiModel(tuple(kinds), gazetteer, semi_crf.fit(batches, len(kinds), epochs))


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start``, exclusive ``end`` and ``by_pattern`` of all PII found in ``text``.

    Offsets are in code points, and spans are sorted by kind, then start. Every pattern match is included. A model span
    is included unless it overlaps a match of another kind or is fully covered by matches. It may extend a match of the
    same kind because, for example, the email pattern misses everything before an accented character. Ties between
    segmentations are broken from left to right. Null text has no spans. Each row is processed independently and in
    full, so a task needs memory of about 30 times the size of its longest text.
    """
    schema = (
        "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    )
    detect_spans = map_blocks(
        lambda block: {"spans": pa.array(_find_all_spans(block, model), _SPANS_TYPE)}
    )
    return expand_struct(
        docs,
        apply_arrow_udf(
            detect_spans, schema, F.make_valid_utf8(F.col("text").cast("string"))
        ),
    )


def mask_pii(annotated_df: DataFrame) -> DataFrame:
    """Replace the ``spans`` from ``find_pii`` in ``text`` with placeholders such as ``<EMAIL>``. Null text stays null.

    Overlapping spans are merged into one placeholder that takes the kind of the first span.
    """

    def mask_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    def mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [text and mask_text(text, row_spans) for text, row_spans in rows],
            pa.string(),
        )

    return annotated_df.withColumn(
        "text",
        apply_arrow_udf(
            mask_batch,
            "string",
            F.make_valid_utf8(F.col("text").cast("string")),
            "spans",
        ),
    )


class _Tokens(NamedTuple):
    """Per-token feature arrays.

    ``shapes`` packs the class of the first character with the union of all the token's character classes. ``gaps`` is
    the byte that follows the token.
    """

    starts: np.ndarray
    ends: np.ndarray
    lines: np.ndarray
    shapes: np.ndarray
    gaps: np.ndarray
    digits: np.ndarray
    cues: np.ndarray


def _classify_character(byte: int) -> int:
    character = bytes([byte])
    if character in SEPARATORS:
        return 0
    if character.isalnum() or byte > 127:
        return (
            _DIGIT if character.isdigit() else _UPPER if character.isupper() else _LOWER
        )
    return {b"@": _AT, b".": _DOT, b"-": _DASH, b"(": _BRACKET, b")": _BRACKET}.get(
        character, _OTHER
    )


_CHARACTER_CLASSES = bytes(map(_classify_character, range(256)))


def _tokenize(block: Block, gazetteer: Gazetteer) -> _Tokens:
    char_classes = np.frombuffer(
        bytearray(block.data).translate(_CHARACTER_CLASSES), np.uint8
    )
    char_classes[:-1] *= (char_classes[:-1] != _DOT) | (char_classes[1:] != 0)
    starts, ends = find_true_runs(char_classes != 0)
    # Accented Latin capitals are encoded as C3 80 to C3 9E in UTF-8.
    char_classes[
        starts[(block.data[starts] == 0xC3) & (block.data[starts + 1] <= 0x9E)]
    ] = _UPPER
    line_ends = block.line_ends()
    digit_counts = np.bincount(
        np.searchsorted(ends, np.flatnonzero(char_classes == _DIGIT), "right"),
        minlength=len(starts),
    )
    gazetteer_indices = (
        pc.index_in(block.lowered().hashes(starts, ends), pa.array(gazetteer.hashes))
        .fill_null(-1)
        .to_numpy()
    )
    class_ids = np.append(gazetteer.classes, 0)[gazetteer_indices]
    # Assign class 1 to words that end in a street suffix and precede a number.
    for index in np.flatnonzero(
        (digit_counts[1:] > 0) & (digit_counts[:-1] == 0) & (class_ids[:-1] == 0)
    ):
        class_ids[index] = (
            block.data[starts[index] : ends[index]]
            .tobytes()
            .endswith(_STREET_SUFFIX_BYTES)
        )
    return _Tokens(
        starts,
        ends,
        lines=np.repeat(
            np.arange(len(line_ends)), count_per_interval(starts, line_ends)
        ),
        shapes=char_classes[starts].astype(np.uint32) << 8
        | np.bitwise_or.reduceat(char_classes, starts),
        gaps=block.data[ends].astype(np.uint32),
        digits=digit_counts.astype(np.uint32),
        cues=class_ids.astype(np.uint32),
    )


def _build_lattice(tokens: _Tokens) -> Lattice:
    """Compute the features of every candidate span. Features never cross line boundaries."""
    num_tokens = len(tokens.starts)
    same_line = {}
    for offset in range(-_CONTEXT_TOKENS, MAX_SPAN_TOKENS):
        same_line[offset] = np.roll(tokens.lines, -offset) == tokens.lines
        same_line[offset][
            slice(max(num_tokens - offset, 0), None) if offset >= 0 else slice(-offset)
        ] = False

    def shift(values: np.ndarray, offset: int) -> np.ndarray:
        return np.roll(values, -offset) * same_line[offset]

    shapes = tokens.shapes
    separators = tokens.gaps
    class_ids = tokens.cues
    lengths = np.minimum(tokens.ends - tokens.starts, 24).astype(np.uint32)
    # Include the length in the shape only for tokens that contain digits.
    sized_shapes = shapes | lengths * (tokens.digits > 0) << 16
    is_lowercase = (shapes == _LOWER << 8 | _LOWER).astype(np.uint32)
    start_features = [
        shapes,
        shift(class_ids, -1),
        shift(class_ids, -1) << 16 | shapes,
        shift(class_ids, -1) << 8 | shift(separators, -1),
        sized_shapes & ~np.uint32(0xFF00),
        shift(class_ids, -2) << 16 | shift(class_ids, -1),
        shift(sized_shapes, -1),
        class_ids << 16 | shapes,
    ]
    end_features = [
        shapes,
        class_ids << 16 | shapes,
        shift(sized_shapes, 1) * (separators == ord(" ")),
    ]

    span_features = np.empty((MAX_SPAN_TOKENS, 5, num_tokens), np.intp)
    # A token's tag combines its gazetteer class with the class of its first character. A span's tag sequence starts
    # with the gazetteer classes of the two preceding tokens.
    tags = class_ids << 8 | shapes >> 8
    tag_sequence = shift(class_ids, -2) << 24 | shift(class_ids, -1) << 16 | tags
    span_shape = sized_shapes
    digit_count = tokens.digits
    span_length = lengths
    lowercase_count = is_lowercase
    for end_offset in range(MAX_SPAN_TOKENS):
        if end_offset:
            span_shape = (
                span_shape * 0x01000193 + shift(separators, end_offset - 1)
            ) * 0x01000193 + shift(sized_shapes, end_offset)
            digit_count = digit_count + shift(tokens.digits, end_offset)
            span_length = span_length + shift(lengths, end_offset)
            lowercase_count = lowercase_count + shift(is_lowercase, end_offset)
            tag_sequence = tag_sequence * 0x01000193 + shift(tags, end_offset)
        features = [
            span_shape,
            span_shape * 31 + span_length,
            np.minimum(digit_count, 24),
            lowercase_count,
            tag_sequence,
        ]
        span_features[end_offset] = _hash_features(
            features,
            len(start_features) + len(end_features) + end_offset * len(features),
        )
    valid_mask = np.stack(
        [same_line[end_offset] for end_offset in range(MAX_SPAN_TOKENS)]
    )
    return Lattice(
        _hash_features(start_features, 0),
        _hash_features(end_features, len(start_features)),
        span_features,
        valid_mask,
        tokens.lines,
    )


def _hash_features(features: list[np.ndarray], first_feature_id: int) -> np.ndarray:
    """Hash feature values to weight indices, numbering the features consecutively from ``first_feature_id``."""
    hashes = np.stack(features)
    hashes += (
        np.arange(first_feature_id, first_feature_id + len(features), dtype=np.uint32)[
            :, None
        ]
        * 0x3C6EF372
    )
    hashes *= 0x85EBCA6B
    hashes ^= hashes >> 15
    hashes *= 0x9E3779B1
    return hashes >> 32 - SLOT_BITS


def _get_gold_segments(
    examples: Sequence[tuple[str, Sequence[Span]]],
    block: Block,
    tokens: _Tokens,
    kinds: Sequence[str],
) -> list[Segment]:
    """Align gold spans to token segments, skipping any that are too long, cross a line or overlap an earlier one."""
    segments = []
    for offset, (text, spans) in zip(block.starts, examples):
        for span in sorted(spans, key=lambda span: span.start):
            first = np.searchsorted(
                tokens.ends, offset + len(text[: span.start].encode()), "right"
            )
            last = (
                np.searchsorted(tokens.starts, offset + len(text[: span.end].encode()))
                - 1
            )
            is_valid = (
                0 <= last - first < MAX_SPAN_TOKENS
                and tokens.lines[first] == tokens.lines[last]
            )
            if is_valid and (not segments or segments[-1].last < first):
                segments.append(Segment(first, last, kinds.index(span.kind)))
    return segments


def _predict_spans(block: Block, model: PiiModel) -> dict[int, list[Span]]:
    """Return the spans of each line's highest-scoring segmentation, keyed by text index."""
    tokens = _tokenize(block, model.cues)
    candidates_by_line = defaultdict(list)
    for tile_start in range(0, len(tokens.starts), _TILE_SIZE):
        context_start = max(tile_start - _CONTEXT_TOKENS, 0)
        lattice = _build_lattice(
            _Tokens(
                *(
                    column[context_start : tile_start + _TILE_SIZE + MAX_SPAN_TOKENS]
                    for column in tokens
                )
            )
        )
        for first, last, kind, score in model.field.contenders(lattice):
            if tile_start <= context_start + first < tile_start + _TILE_SIZE:
                candidates_by_line[tokens.lines[context_start + first]].append(
                    Segment(context_start + first, context_start + last, kind, score)
                )

    continuation_offsets = np.flatnonzero(block.data & 0xC0 == 0x80)
    spans = defaultdict(list)
    for candidates in candidates_by_line.values():
        for segment in model.field.best_segmentation(candidates):
            text_index = block.owners(tokens.starts[segment.first])
            byte_offsets = np.array(
                [
                    block.starts[text_index],
                    tokens.starts[segment.first],
                    tokens.ends[segment.last],
                ]
            )
            text_start, start, end = (
                byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            ).tolist()
            spans[text_index].append(
                Span(model.kinds[segment.kind], start - text_start, end - text_start)
            )
    return spans


def _find_all_spans(block: Block, model: PiiModel) -> list[list[tuple]]:
    predicted_spans = _predict_spans(block, model)
    rows = []
    kind_ranks = {
        kind: rank
        for rank, kind in enumerate(dict.fromkeys((*PII_KINDS, *model.kinds)))
    }
    for text_index, text in enumerate(block.texts):
        spans = [(*span, True) for span in find_pattern_spans(text.decode())]
        if text_index in predicted_spans:
            pattern_labels = np.full(len(text), -1, np.int8)
            for kind, start, end, _ in spans:
                pattern_labels[start:end] = kind_ranks[kind]
            for kind, start, end in predicted_spans[text_index]:
                if set(pattern_labels[start:end].tolist()) - {kind_ranks[kind]} == {-1}:
                    spans.append((kind, start, end, False))
        rows.append(sorted(spans, key=lambda span: (kind_ranks[span[0]], span[1])))
    return rows
