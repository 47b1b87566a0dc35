"""Product quantization in exact integer arithmetic, compressing each vector to one byte per subvector.

Components are scaled and floored, vectors are split into equal-length subvectors (``parts``), and one codebook per
subspace is trained with k-means over all vectors. The subvectors are stored once as Hilbert-sorted blocks
(``hilbert_blocks``); each iteration scans those and shuffles only one set of partial sums per task. Vectors are never
shuffled, so duplicates cannot create a hot key.

Input DataFrames have ``vec_id`` and ``embedding`` columns. Edge cases:

* A vector is dropped if it is null, or if any component is null, non-finite or beyond ``MAX_COMPONENT`` once scaled.
* Short and empty vectors are zero-padded to the maximum length, rounded up to a multiple of ``parts``.
* Duplicate rows are all counted. Seed vectors with equal ids are ordered by embedding, and null ids sort last.
* Distance ties go to the centroid with the lowest index. Empty input gives empty codebooks and no rows.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    checkpointed,
    apply_arrow_udf,
    configure_text_session,
    expand_struct,
)
from tillhouse.llm.hilbert_blocks import POINTS_PER_BLOCK, Blocks, hilbert_order
from tillhouse.llm.texts import to_list_array, enumerate_groups, batch_by_size

# Leaves headroom to sum millions of components without overflowing 64 bits.
MAX_COMPONENT = 1 << 40

# Bytes of vectors a task sorts at a time. Larger batches give tighter bounding boxes, but a task needs about six times
# this much memory.
BATCH_BYTES = 16 << 20

_BLOCK_SCHEMA = "part int, size long, low array<long>, high array<long>, sums array<long>, points array<long>"


@dataclass(frozen=True)
class Codebooks:
    """One codebook per subspace. ``entries[part, index]`` is the centroid for a code byte, in units of 1/``scale``."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Return a digest that identifies this codebook version, over all components as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Scale vectors to integers and split them into subvectors, with shape ``parts x vectors x components``."""
        parts, _, subvector_dim = self.entries.shape
        lengths = vectors.value_lengths().to_numpy()
        scaled = np.floor(
            vectors.flatten().to_numpy().astype(np.float64) * self.scale
        ).astype(np.int64)
        if (lengths > parts * subvector_dim).any():
            raise ValueError(
                f"These codebooks are for vectors of at most {parts * subvector_dim} components."
            )
        if (lengths < parts * subvector_dim).any():
            unpadded = scaled
            scaled = np.zeros((len(vectors), parts * subvector_dim), np.int64)
            scaled[enumerate_groups(lengths)] = unpadded
        return scaled.reshape(len(vectors), parts, subvector_dim).transpose(1, 0, 2)


def train_codebooks(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    iterations: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Run k-means on all vectors, seeding the centroids from the vectors with the smallest ids, in ascending order.

    Each iteration replaces a centroid with the floored mean of its assigned subvectors. The centroid of an empty
    cluster is left unchanged.
    """
    if not 1 <= entries <= 256:
        raise ValueError("An entry's index must fit one byte.")
    valid_vectors = _filter_valid_vectors(vectors, scale).select("vec_id", "embedding")
    max_dim = valid_vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    empty_codebooks = Codebooks(
        np.zeros((parts, 0, -(-max_dim // parts)), np.int64), scale
    )
    seeds = (
        valid_vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()["embedding"]
    )
    if not len(seeds):
        return empty_codebooks

    blocks = checkpointed(
        valid_vectors.select("embedding").mapInArrow(
            partial(_build_sorted_blocks, empty_codebooks), _BLOCK_SCHEMA
        )
    )
    centroids = empty_codebooks.cut(seeds.combine_chunks())
    for _ in range(iterations):
        centroids = _update_centroids(blocks, centroids)
    return Codebooks(centroids, scale)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add the binary ``code`` (each subvector's nearest centroid) and ``error`` (the sum of squared distances).

    ``error`` is null if it overflows 64 bits. A vector longer than the codebooks' dimension fails the job.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunks in batch_by_size(batches, BATCH_BYTES):
            yield _encode_batch(codebooks, pa.concat_arrays(chunks))

    return expand_struct(
        _filter_valid_vectors(vectors, codebooks.scale),
        apply_arrow_udf(encode, "code binary, error long", "embedding"),
    )


def decode_vectors(encoded_vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``decoded``, the vector reconstructed from each ``code``."""
    parts, _, subvector_dim = codebooks.entries.shape

    def decode(codes: pa.Array) -> pa.Array:
        centroid_indices = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
            len(codes), parts
        )
        components = (
            codebooks.entries[np.arange(parts), centroid_indices] / codebooks.scale
        )
        return to_list_array(
            components.ravel(), np.full(len(codes), parts * subvector_dim)
        )

    return encoded_vectors.withColumn(
        "decoded", apply_arrow_udf(decode, "array<double>", "code")
    )


def _filter_valid_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    configure_text_session(vectors.sparkSession)
    # array_contains returns null if there is no NaN but a null component, so those vectors are filtered out too.
    return vectors.filter(
        f"""NOT array_contains(embedding, float('NaN'))
            AND coalesce(greatest(array_max(embedding), -array_min(embedding)), 0) < {MAX_COMPONENT / scale}D"""
    )


def _build_sorted_blocks(
    shape: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunks in batch_by_size((batch["embedding"] for batch in batches), BATCH_BYTES):
        for part, points in enumerate(shape.cut(pa.concat_arrays(chunks))):
            sizes, *arrays = Blocks.of(points[hilbert_order(points)])
            list_columns = [
                to_list_array(values.ravel(), np.full(len(sizes), values[0].size))
                for values in arrays
            ]
            yield pa.record_batch(
                [np.full(len(sizes), part, np.int32), sizes, *list_columns],
                ["part", *Blocks._fields],
            )


def _update_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. Only codebook-sized totals are collected to the driver."""
    parts, entries, subvector_dim = centroids.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, subvector_dim + 1), object)
        for batch in batches:
            low, high, sums, points = (
                batch[name].flatten().to_numpy() for name in Blocks._fields[1:]
            )
            block_stats = (
                values.reshape(-1, subvector_dim) for values in (low, high, sums)
            )
            batch_blocks = Blocks(
                batch["size"].to_numpy(),
                *block_stats,
                points.reshape(-1, subvector_dim, POINTS_PER_BLOCK),
            )
            part_indices = batch["part"].to_numpy()
            for part in np.unique(part_indices):
                totals[part] += (
                    batch_blocks.take(part_indices == part)
                    .totals(centroids[part])
                    .astype(object)
                )
        cells = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": cells, "total": pa.array(totals.ravel()[cells], pa.decimal128(38))}
        )

    cell_totals = (
        blocks.mapInArrow(compute_partial_sums, "cell long, total decimal(38,0)")
        .groupBy("cell")
        .agg(F.sum("total"))
    )
    totals = np.zeros((parts, entries, subvector_dim + 1), object)
    for cell, total in cell_totals.collect():
        totals.flat[cell] = int(total)
    sums = totals[:, :, :-1]
    counts = totals[:, :, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )


def _encode_batch(codebooks: Codebooks, vectors: pa.Array) -> pa.Array:
    codes, distances = [], []
    for codebook, points in zip(codebooks.entries, codebooks.cut(vectors)):
        order = hilbert_order(points)
        blocks = Blocks.of(points[order])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        nearest, distance = blocks.nearest(codebook, blocks.shortlists(codebook))
        codes.append(nearest.ravel()[inverse_order])
        distances.append(distance.ravel()[inverse_order])
    packed = pa.Array.from_buffers(
        pa.binary(len(codes)),
        len(vectors),
        [None, pa.py_buffer(np.column_stack(codes))],
    )
    return pa.StructArray.from_arrays(
        [packed.cast(pa.binary()), _sum_distances_exact(np.stack(distances))],
        ["code", "error"],
    )


def _sum_distances_exact(distances: np.ndarray) -> pa.Array:
    if distances.dtype == np.int32:
        return pa.array(distances.sum(0, dtype=np.int64))
    return pa.array(
        [
            total if total < 1 << 63 else None
            for total in distances.astype(object).sum(0)
        ],
        pa.int64(),
    )
