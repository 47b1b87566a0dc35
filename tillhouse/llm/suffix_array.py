"""Suffix array construction with SA-IS (Nong, Zhang and Chan, 2009) and permuted LCP arrays for a single shard."""

import numpy as np

from tillhouse.llm.texts import sliding_uint64_view

_EMPTY_SLOT = -1


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of the byte array ``data``, in lexicographic order."""
    text = np.zeros(len(data) + 1, np.int32)
    np.add(data, 1, out=text[:-1], dtype=np.int32)
    return _sort_suffixes(text)[1:] if len(data) else text[:0]


def compute_permuted_lcp(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, per position, the longest common prefix (LCP) length of its suffix and the preceding one in ``order``.

    If both suffixes are preceded by the same byte, the value is reducible: it is one less than at the previous position
    (Kärkkäinen, Manzini and Puglisi, 2009). Only the irreducible pairs are compared, eight bytes at a time.
    """
    size = len(data)
    padded = np.append(data, np.zeros(8, np.uint8))
    previous = np.full(size, size)
    previous[order[1:]] = order[:-1]
    is_reducible = (
        (np.roll(data, 1) == padded[previous - 1]) & (previous > 0) & (previous < size)
    )
    is_reducible[:1] = False

    uint64_view = sliding_uint64_view(padded)
    match_ends = np.zeros(size, np.int64)
    starts = np.flatnonzero(~is_reducible)
    positions = starts
    previous_positions = previous[starts]
    while len(starts):
        diff_bits = uint64_view[positions] ^ uint64_view[previous_positions]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        equal_bytes = np.minimum(
            equal_bytes, size - np.maximum(positions, previous_positions)
        )
        match_ends[starts] = positions + equal_bytes
        active = np.flatnonzero(equal_bytes == 8)
        starts = starts[active]
        positions = positions[active] + 8
        previous_positions = previous_positions[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text terminated by a unique zero sentinel."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    buckets = _SuffixBuckets(text, is_s_type)
    initial_order = buckets.induce(lms_positions[np.argsort(text[lms_positions])])
    sorted_lms = initial_order[is_lms.take(initial_order)]
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[_sort_suffixes(ranks)]
    return buckets.induce(sorted_lms)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each leftmost S-type (LMS) substring, in text order. Equal substrings share a rank."""
    lms_indices = np.empty(len(text), np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_indices.take(sorted_lms)
    lengths = np.diff(lms_positions, append=lms_positions[-1]).take(lms_indices)

    differs = lengths[1:] != lengths[:-1]
    unresolved, offset = np.flatnonzero(~differs), 0
    while len(unresolved):
        is_mismatch = text[offset:].take(sorted_lms[unresolved]) != text[offset:].take(
            sorted_lms[1:][unresolved]
        )
        differs[unresolved[is_mismatch]] = True
        unresolved = unresolved[~is_mismatch & (lengths[unresolved] > offset)]
        offset += 1
    ranks = np.zeros(len(lms_positions), np.int32)
    ranks[lms_indices[1:]] = np.cumsum(differs)
    return ranks


class _SuffixBuckets:
    """Bucket layout for induced sorting: one bucket per first symbol, with L-type (larger) before S-type (smaller)."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        counts = np.bincount(2 * text + is_s_type, minlength=2 * int(text.max()) + 2)
        sizes = counts[::2] + counts[1::2]
        self._text = text
        self._ends = np.cumsum(sizes)
        self._starts = self._ends - sizes
        self._holds_smaller = np.repeat(np.arange(len(counts)) % 2 == 1, counts)
        # For each position, the preceding symbol if its suffix is S-type or L-type respectively, and 0 otherwise.
        self._smaller_before = np.roll(text * is_s_type, 1)
        self._larger_before = np.roll(text * ~is_s_type, 1)

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Place the LMS suffixes in the given order, then induce the L-type and S-type suffixes from them."""
        order = np.where(self._holds_smaller, np.int32(0), np.int32(_EMPTY_SLOT))
        symbols = self._text.take(lms_suffixes)
        offsets = self._ends - np.cumsum(
            np.bincount(symbols, minlength=len(self._ends))
        )
        order[offsets.take(symbols) + np.arange(len(lms_suffixes))] = lms_suffixes
        _induce_sort(order, self._larger_before, self._starts.copy())

        reversed_order = np.where(self._holds_smaller, np.int32(_EMPTY_SLOT), order)[
            ::-1
        ].copy()
        reversed_order[-1] = len(order) - 1
        _induce_sort(reversed_order, self._smaller_before, len(order) - self._ends)
        return reversed_order[::-1].copy()


def _induce_sort(
    order: np.ndarray, preceding_symbols: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Fill empty slots from left to right, placing each suffix's predecessor at the head of the predecessor's bucket.

    All entries before the next empty slot are already final, so they are processed in one vectorised step.
    """
    cursor, lookahead = 0, 1
    while cursor < len(order):
        chunk = order[cursor : cursor + lookahead]
        min_index = chunk.argmin()
        if chunk[min_index] == _EMPTY_SLOT:
            chunk = chunk[:min_index]
        cursor = cursor + len(chunk)
        lookahead = min(4 * len(chunk) + 1024, 1 << 16)

        symbols = preceding_symbols.take(chunk)
        inducing_indices = (symbols > 0).nonzero()[0]
        keys = symbols[inducing_indices].astype(np.int64) << 16 | inducing_indices
        keys.sort()
        symbols = keys >> 16
        slots = (
            bucket_heads[symbols] + np.arange(len(keys)) - symbols.searchsorted(symbols)
        )
        order[slots] = chunk[keys & 0xFFFF] - 1
        bucket_heads[symbols] = slots + 1
