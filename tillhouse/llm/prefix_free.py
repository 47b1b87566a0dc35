"""Executor-side word-level prefix-free parsing (Boucher et al., 2019) and n-gram counting over the resulting chunks.

A *trigger* is a window of words whose hash is divisible by a modulus. A chunk spans from one trigger to the end of the
next, so identical passages produce identical chunks at any offset, and adjacent chunks overlap by one window. A chunk
*owns* the words before that overlap. An n-gram at most one word longer than the window is fully contained in the chunk
that owns its first word.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.texts import (
    GOLDEN_GAMMA,
    Block,
    to_list_array,
    enumerate_groups,
    mix64,
    find_run_starts,
    find_true_runs,
)

# Phrases never span a segment delimiter; word delimiters only separate words.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = b" \t"

# A packed count is a uint64 holding the upper bits of an n-gram's hash and a count that saturates at MAX_PACKED_COUNT.
COUNT_BITS = 16
MAX_PACKED_COUNT = (1 << COUNT_BITS) - 1

_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(SEGMENT_DELIMITERS + WORD_DELIMITERS))


def parse_chunks(
    block: Block, window: int, modulus: int
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Split texts into chunks and return each chunk's text index, space-joined words and owned word count.

    About one in ``modulus`` windows is a trigger. Segment boundaries also end a chunk, without an overlap.
    """
    starts, ends = find_true_runs(_IS_WORD_BYTE[block.data])
    segment_starts = find_run_starts(
        np.searchsorted(np.flatnonzero(_IS_SEGMENT_DELIMITER[block.data]), starts)
    )
    remaining = _room(segment_starts, len(starts))
    is_trigger = (remaining >= window) & (
        _hash_ngrams(block.hashes(starts, ends), window) % np.uint64(modulus) == 0
    )
    is_trigger[segment_starts] = True
    chunk_starts = np.flatnonzero(is_trigger)
    n_owned = np.diff(chunk_starts, append=len(starts))
    chunks = _join_words(
        block,
        starts,
        ends,
        chunk_starts,
        np.minimum(n_owned + window, remaining[chunk_starts]),
    )
    return block.owners(starts[chunk_starts]), chunks, n_owned.astype(np.int32)


class NgramBatch:
    """The n-grams in a batch of chunk dictionary rows with columns ``lang``, ``chunk``, ``owned`` and ``frequency``.

    An n-gram is identified by its length and the position of its first word among all words in the batch.
    """

    def __init__(self, rows: pa.RecordBatch):
        lines = pc.binary_join(
            to_list_array(rows["chunk"], np.array([len(rows)])),
            pa.scalar(b"\n", rows["chunk"].type),
        )
        self._block = Block(lines.to_pylist())
        self._starts, self._ends = self._block.words()
        chunk_starts = np.flatnonzero(self._block.data[self._starts - 1] != ord(" "))
        self._chunk, index_in_chunk = enumerate_groups(
            np.diff(chunk_starts, append=len(self._starts))
        )
        self._room = _room(chunk_starts, len(self._starts))
        self._is_owned = index_in_chunk < rows["owned"].to_numpy()[self._chunk]
        self._frequencies = rows["frequency"].to_numpy()

        self._languages = rows["lang"].dictionary_encode()
        lang_names = Block(self._languages.dictionary.cast(pa.binary()).to_pylist())
        salts = mix64(lang_names.hashes(lang_names.starts, lang_names.ends))[
            self._languages.indices.to_numpy()
        ]
        self._words = self._block.hashes(self._starts, self._ends) + salts[self._chunk]

    def positions(
        self, length: int, can_extend: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the positions of owned n-grams. ``can_extend`` marks the words that may be joined to the next word."""
        is_selected = self._is_owned & (self._room >= length)
        if can_extend is not None:
            for offset in range(length - 1):
                is_selected &= np.roll(can_extend, -offset)
        return np.flatnonzero(is_selected)

    def keys(self, length: int, positions: np.ndarray | None = None) -> np.ndarray:
        """Hash the language and words of the given n-grams (default: all), truncated to fit a packed count."""
        return _hash_ngrams(self._words, length, positions) >> COUNT_BITS

    def tallies(self, length: int, positions: np.ndarray) -> np.ndarray:
        """Return one packed count per n-gram, weighted by its chunk's frequency."""
        weights = np.minimum(self._frequencies, MAX_PACKED_COUNT).astype(np.uint64)
        return (
            self.keys(length, positions) << COUNT_BITS | weights[self._chunk[positions]]
        )

    def counts(self, length: int, positions: np.ndarray, num_ranges: int) -> pa.Table:
        """Group n-grams by exact text and return ``lang``, ``phrase``, key ``range`` and weighted ``count``."""
        chunk_indices = self._chunk[positions]
        occurrences = {
            "lang": self._languages.indices.take(chunk_indices),
            "phrase": _join_words(
                self._block,
                self._starts,
                self._ends,
                positions,
                np.full(len(positions), length),
            ),
            "range": assign_key_ranges(self.keys(length, positions), num_ranges),
            "count": self._frequencies[chunk_indices],
        }
        summed = merge_phrase_counts(pa.table(occurrences))
        return summed.set_column(
            0, "lang", self._languages.dictionary.take(summed["lang"])
        )


def assign_key_ranges(keys: np.ndarray, num_ranges: int) -> np.ndarray:
    """Assign each key to one of ``num_ranges`` equal-width ranges."""
    return (keys // np.uint64((1 << 64 - COUNT_BITS) // num_ranges + 1)).astype(
        np.int64
    )


def merge_packed_counts(packed_counts: np.ndarray) -> np.ndarray:
    """Sum packed counts by key, saturating at ``MAX_PACKED_COUNT``, and return them sorted by key."""
    sorted_packed = np.sort(packed_counts)
    run_starts = find_run_starts(sorted_packed >> COUNT_BITS)
    counts = np.minimum(
        np.add.reduceat(sorted_packed & MAX_PACKED_COUNT, run_starts), MAX_PACKED_COUNT
    )
    return sorted_packed[run_starts] >> COUNT_BITS << COUNT_BITS | counts


def merge_phrase_counts(counts: pa.Table) -> pa.Table:
    """Sum the last column, ``count``, grouping by all other columns to get one row per phrase."""
    summed = counts.group_by(counts.column_names[:-1], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return summed.rename_columns({"count_sum": "count"}).select(counts.column_names)


def _room(group_starts: np.ndarray, total: int) -> np.ndarray:
    """For each element of consecutive groups, return how many elements remain in its group, including itself."""
    bounds = np.append(group_starts, total)
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(total)


def _hash_ngrams(
    words: np.ndarray, length: int, positions: np.ndarray | None = None
) -> np.ndarray:
    hashes = np.zeros(len(words if positions is None else positions), np.uint64)
    for offset in range(length):
        hashes = hashes * GOLDEN_GAMMA + (
            np.roll(words, -offset) if positions is None else words[positions + offset]
        )
    return mix64(hashes)


def _join_words(
    block: Block,
    starts: np.ndarray,
    ends: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
) -> pa.Array:
    """Join each run of ``lengths`` words starting at ``positions`` with single spaces."""
    offsets = np.append(np.column_stack([starts, ends]), len(block.data)).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(block.data)]
    words_and_gaps = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    run, index_in_run = enumerate_groups(lengths)
    return pc.binary_join(
        to_list_array(
            words_and_gaps.take(2 * (positions[run] + index_in_run)), lengths
        ),
        b" ",
    )
