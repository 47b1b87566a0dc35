"""Exact in-task nearest-codebook-entry search for integer points, stored in flat blocks in Hilbert curve order.

Points that are close on the curve are close in space, so each block has a small bounding box. A block's *pivot* is the
entry with the smallest distance to its farthest corner. An entry that is farther away than the pivot even at its most
favorable corner cannot be nearest to any point in the block, so it is pruned.
"""

from typing import NamedTuple

import numpy as np

POINTS_PER_BLOCK = 32

# The curve covers 2 ** CURVE_BITS cells on at most CURVE_AXES axes. It is used only to sort the points.
CURVE_BITS = 16
CURVE_AXES = 8


class Blocks(NamedTuple):
    """Per-block point count, bounding box, coordinate sums, and points with shape ``axes x POINTS_PER_BLOCK``.

    A partial block is padded by repeating its last point.
    """

    size: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> "Blocks":
        """Split points (one per row) into blocks, preserving their order."""
        block_starts = np.arange(0, len(points), POINTS_PER_BLOCK)
        padded = np.pad(
            points, ((0, -len(points) % POINTS_PER_BLOCK), (0, 0)), mode="edge"
        )
        block_points = (
            padded.reshape(len(block_starts), POINTS_PER_BLOCK, -1)
            .transpose(0, 2, 1)
            .copy()
        )
        return cls(
            np.diff(block_starts, append=len(points)),
            block_points.min(2),
            block_points.max(2),
            np.add.reduceat(points, block_starts),
            block_points,
        )

    def take(self, selection: np.ndarray) -> "Blocks":
        return Blocks(*(values[selection] for values in self))

    def shortlists(self, codebook: np.ndarray) -> np.ndarray:
        """Return a per-block mask of the entries that can be nearest, or tied for nearest, within its bounding box."""
        dtype = self._exact_type(codebook)
        entries = codebook.T.astype(dtype)
        sq_dist_low, sq_dist_high = (
            (bound.astype(dtype)[:, :, None] - entries) ** 2
            for bound in (self.low, self.high)
        )
        pivot = (
            np.maximum(sq_dist_low, sq_dist_high)
            .sum(1, keepdims=True)
            .argmin(2, keepdims=True)
        )
        pivot_deltas = [
            sq_dist - np.take_along_axis(sq_dist, pivot, 2)
            for sq_dist in (sq_dist_low, sq_dist_high)
        ]
        return np.minimum(*pivot_deltas).sum(1) <= 0

    def nearest(
        self, codebook: np.ndarray, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest entry (the lowest on ties) and its squared distance."""
        dtype = self._exact_type(codebook)
        candidate_counts = candidate_mask.sum(1)
        # Sort by descending candidate count, so that the blocks with candidates remaining always form a prefix.
        order = np.argsort(-candidate_counts)
        points = self.points[order].astype(dtype)
        entries = codebook.astype(dtype)
        candidate_indices = np.argsort(
            ~candidate_mask[order], axis=1, kind="stable"
        ).astype(np.uint8)
        best_indices = np.zeros((len(order), POINTS_PER_BLOCK), np.uint8)
        min_distances = np.zeros((len(order), POINTS_PER_BLOCK), dtype)
        for i in range(candidate_counts.max(initial=0)):
            candidates = candidate_indices[: np.count_nonzero(candidate_counts > i), i]
            diffs = points[: len(candidates)] - entries[candidates][:, :, None]
            distances = (diffs * diffs).sum(1, dtype=dtype)
            is_closer = i == 0 or distances < min_distances[: len(candidates)]
            np.copyto(min_distances[: len(candidates)], distances, where=is_closer)
            np.copyto(
                best_indices[: len(candidates)], candidates[:, None], where=is_closer
            )
        inverse_order = np.argsort(order)
        return best_indices[inverse_order], min_distances[inverse_order]

    def totals(self, codebook: np.ndarray) -> np.ndarray:
        """Return, for each entry, the coordinate sums of the points assigned to it, followed by their count.

        A block with a single candidate entry contributes its precomputed sums, so its points are not scanned.
        """
        totals = np.zeros((len(codebook), codebook.shape[1] + 1), np.int64)
        candidate_mask = self.shortlists(codebook)
        has_one_candidate = candidate_mask.sum(1) == 1
        np.add.at(
            totals,
            candidate_mask[has_one_candidate].argmax(1),
            np.column_stack([self.sums, self.size])[has_one_candidate],
        )

        ambiguous_blocks = self.take(~has_one_candidate)
        valid_mask = np.arange(POINTS_PER_BLOCK) < ambiguous_blocks.size[:, None]
        assignments = ambiguous_blocks.nearest(
            codebook, candidate_mask[~has_one_candidate]
        )[0][valid_mask]
        for axis in range(codebook.shape[1]):
            np.add.at(
                totals[:, axis],
                assignments,
                ambiguous_blocks.points[:, axis][valid_mask],
            )
        totals[:, -1] += np.bincount(assignments, minlength=len(codebook))
        return totals

    def _exact_type(self, codebook: np.ndarray) -> type:
        """Return the narrowest dtype that fits every squared distance, falling back to Python ints beyond 64 bits."""
        span = int(self.high.max(initial=codebook.max(initial=0))) - int(
            self.low.min(initial=codebook.min(initial=0))
        )
        max_sq_dist = codebook.shape[1] * span**2
        return next(
            (
                dtype
                for dtype in (np.int32, np.int64)
                if max_sq_dist <= np.iinfo(dtype).max
            ),
            object,
        )


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Return the indices that sort the points along a Hilbert curve over their highest-variance axes."""
    coordinates = np.ascontiguousarray(points.T, np.float32)
    std_devs = coordinates.std(1)
    top_axes = coordinates[np.argsort(-std_devs)[:CURVE_AXES]]
    bits = min(8, CURVE_BITS // len(top_axes))
    # Scale the grid to the bulk of the points, so that an outlier does not collapse the rest into one cell.
    normalized = (top_axes - top_axes.mean(1, keepdims=True)) / (
        5 * std_devs.max() + 1
    ) + 0.5
    cells = np.clip(normalized * 2**bits, 0, 2**bits - 1).astype(np.uint8)
    return np.argsort(hilbert_keys(cells, bits), kind="stable")


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each cell (Skilling, 2004). ``cells`` has one row of coordinates per axis."""
    axes = cells.copy()
    for bit in range(bits - 1, 0, -1):
        low_bits_mask = np.uint8((1 << bit) - 1)
        for axis in axes:
            invert_mask = (axis >> bit & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (invert_mask ^ low_bits_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.zeros(axes.shape[1], np.uint16)
    for bit in reversed(range(bits)):
        for axis in axes:
            gray_code = gray_code << 1 | axis >> bit & 1
    for shift in (1, 2, 4, 8):
        gray_code ^= gray_code >> shift
    return gray_code
