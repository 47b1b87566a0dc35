"""Word boundaries and hashes for many texts at once, as used inside tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays derived from this much text still fit the processor's cache.
BLOCK_BYTES = 1 << 20
LINE_BREAK = ord("\n")

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Block:
    """UTF-8 texts laid end to end, each followed by a line break. Positions count bytes from the block's start."""

    def __init__(self, texts: Sequence[bytes]):
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.texts = texts
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        padded = np.frombuffer(b"\n".join([*texts, bytes(8)]), np.uint8)
        self.data = padded[:-8]
        self.eights = sliding_uint64_view(padded)

    def __len__(self) -> int:
        return len(self.texts)

    def lowered(self) -> "Block":
        """The block with A-Z in lower case."""
        return Block([text.lower() for text in self.texts])

    def within(self, first: str, last: str) -> np.ndarray:
        """Whether each byte lies in a range of ASCII characters."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the stretches between ASCII white space."""
        return find_true_runs(~(self.within("\t", "\r") | (self.data == ord(" "))))

    def line_ends(self) -> np.ndarray:
        return np.flatnonzero(self.data == LINE_BREAK)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The index of the text that holds each position."""
        return np.searchsorted(self.ends, positions)

    def counts(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending ``positions`` each text holds."""
        return count_per_interval(positions, self.ends)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of all bytes of each span."""
        lengths = ends - starts
        hashes = mix64(
            self._head(starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long = np.flatnonzero(lengths > 8)
        if len(long):
            extra = (lengths[long] - 1) >> 3
            span, step = enumerate_groups(extra)
            skipped = 8 * (step + 1)
            tails = self._head(
                starts[long][span] + skipped, lengths[long][span] - skipped
            )
            tails = mix64(tails - skipped.view(np.uint64) * GOLDEN_GAMMA)
            hashes[long] = mix64(
                hashes[long] + np.add.reduceat(tails, np.cumsum(extra) - extra)
            )
        return hashes

    def _head(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def blocks(texts: pa.Array) -> Iterator[tuple[int, Block]]:
    """Whole texts in blocks of about ``BLOCK_BYTES``, each with the index of its first text. Null reads as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    filled = np.cumsum(pc.binary_length(binary).to_numpy() + 64) // BLOCK_BYTES
    for first, end in pairwise([*find_run_starts(filled).tolist(), len(texts)]):
        yield first, Block(binary[first:end].to_pylist())


def batch_by_size(
    items: Iterable, limit: int, size: Callable[[object], int] = attrgetter("nbytes")
) -> Iterator[list]:
    """Consecutive items, such as Arrow batches, in lists that end as soon as their sizes reach ``limit``."""
    slab, filled = [], 0
    for item in items:
        slab.append(item)
        filled += size(item)
        if filled >= limit:
            yield slab
            slab, filled = [], 0
    if slab:
        yield slab


def map_blocks(
    compute: Callable[[Block], dict[str, object]],
) -> Callable[[pa.Array], pa.Array]:
    """Turn a function from a block to named columns, one value per text, into one from texts to structs."""

    def on_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.record_batch(compute(block)).to_struct_array()
                for _, block in blocks(texts)
            ]
        )

    return on_texts


def sliding_uint64_view(padded: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one little-endian number, without copying."""
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    mixed = values ^ values >> 30
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and exclusive ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The index at which each run of equal values begins."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changed)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[find_run_starts(ordered)]


def count_per_interval(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many ascending ``positions`` lie after each bound's predecessor and not after the bound itself."""
    return np.diff(np.searchsorted(positions, bounds, "right"), prepend=0)


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes, each member's group and its index within that group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Consecutive ``values`` as lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )
