"""A fixed-size table of approximate corpus token frequencies, used by tasks to sort each set's tokens rarest first."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Each hash bucket takes one byte on the executors. Collisions only affect performance and never cause a missed match.
NUM_HASH_BUCKETS = 1 << 22
_BUCKETS_PER_SLICE = 1 << 12


@dataclass(frozen=True)
class TokenFrequencies:
    """Log-scaled token frequency per hash bucket."""

    levels: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return self.levels[hashes & (NUM_HASH_BUCKETS - 1)]


def count_token_frequencies(
    df: DataFrame, tokenize: Callable[[pa.RecordBatch], Iterable[np.ndarray]]
) -> TokenFrequencies:
    """Count the 64-bit token hashes that ``tokenize`` extracts from each batch of ``df``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_HASH_BUCKETS, np.uint32)
        for batch in batches:
            for hashes in tokenize(batch):
                np.add.at(
                    counts,
                    (hashes & (NUM_HASH_BUCKETS - 1)).view(np.int64),
                    np.uint32(1),
                )
        slices = counts.reshape(-1, _BUCKETS_PER_SLICE)
        yield _slices_to_record_batch(
            {index: slices[index] for index in np.flatnonzero(slices.any(axis=1))}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.ones(_BUCKETS_PER_SLICE))
        for batch in batches:
            for index, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                totals[index] += np.frombuffer(counts.as_buffer(), np.uint32)
        yield _slices_to_record_batch(
            {
                index: (4 * np.log2(total)).astype(np.uint8)
                for index, total in totals.items()
            }
        )

    schema = "slice long, counts binary"
    levels = np.zeros(
        (NUM_HASH_BUCKETS // _BUCKETS_PER_SLICE, _BUCKETS_PER_SLICE), np.uint8
    )
    for row in (
        df.mapInArrow(count_partition, schema)
        .repartition("slice")
        .mapInArrow(merge_counts, schema)
        .collect()
    ):
        levels[row.slice] = np.frombuffer(row.counts, np.uint8)
    return TokenFrequencies(levels.ravel())


def _slices_to_record_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = pa.array([values.tobytes() for values in slices.values()], pa.binary())
    return pa.record_batch(
        {"slice": pa.array(list(slices), pa.int64()), "counts": counts}
    )
