"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over hashed features.

Each line of tokens is segmented into entities of bounded length and single non-entity (outside) tokens. An entity's
score is the sum of its feature weights for its label (``kind``), plus a transition weight if it directly follows
another entity. Outside tokens score zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillhouse.llm.texts import enumerate_groups, find_run_starts

SLOT_BITS = 17
_IMPOSSIBLE_SCORE = -1e4


class Lattice(NamedTuple):
    """Features of all candidate segments, as weight indices (slots). The last axis of each array indexes tokens.

    ``opening`` and ``closing`` hold the features of a segment that starts or ends at the token. ``whole[offset]`` holds
    the features of the segment from token ``i`` through ``i + offset``, and ``allowed[offset]`` indicates whether that
    segment stays within one line.
    """

    opening: np.ndarray
    closing: np.ndarray
    whole: np.ndarray
    allowed: np.ndarray
    lines: np.ndarray


class Segment(NamedTuple):
    first: int
    last: int
    kind: int
    score: float = 0.0


@dataclass(frozen=True)
class SemiCrf:
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, lattice: Lattice, offset: int) -> np.ndarray:
        """Score all segments of ``offset + 1`` tokens by start token and label, including disallowed segments."""
        return self._scores(
            lattice, offset, self._sum(lattice.opening), self._sum(lattice.closing)
        )

    def contenders(self, lattice: Lattice) -> list[Segment]:
        """Return candidate segments for decoding, pruning those that cannot outscore labelling their tokens outside."""
        min_score = -2 * max(self.transitions.max(), 0)
        start_scores = self._sum(lattice.opening)
        end_scores = self._sum(lattice.closing)
        candidates = []
        for offset, allowed in enumerate(lattice.allowed):
            scores = self._scores(lattice, offset, start_scores, end_scores)
            starts, labels = np.divmod(
                np.flatnonzero(scores > min_score), len(self.transitions)
            )
            for start, label in zip(
                starts[allowed[starts]].tolist(), labels[allowed[starts]].tolist()
            ):
                candidates.append(
                    Segment(start, start + offset, label, float(scores[start, label]))
                )
        return candidates

    def best_segmentation(self, candidates: Sequence[Segment]) -> list[Segment]:
        """Return the Viterbi path through one line's candidates, decoding boundaries and labels jointly."""
        # A path is a tuple of (score, last segment, previous path).
        best_nonadjacent = (0.0, None, None)
        paths_by_end = {}
        for segment in sorted(candidates):
            for end in [end for end in paths_by_end if end < segment.first - 1]:
                best_nonadjacent = max(
                    best_nonadjacent, *paths_by_end.pop(end), key=lambda path: path[0]
                )
            adjacent_paths = paths_by_end.get(segment.first - 1, [])
            scored_paths = [
                (path[0] + self.transitions[path[1].kind, segment.kind], path)
                for path in adjacent_paths
            ]
            score, previous_path = max(
                [(best_nonadjacent[0], best_nonadjacent), *scored_paths],
                key=lambda entry: entry[0],
            )
            paths_by_end.setdefault(segment.last, []).append(
                (score + segment.score, segment, previous_path)
            )
        path = max(
            [
                best_nonadjacent,
                *(path for paths in paths_by_end.values() for path in paths),
            ],
            key=lambda path: path[0],
        )
        segments = []
        while path[1]:
            segments.append(path[1])
            path = path[2]
        return segments[::-1]

    def expectations(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Compute segment marginals and expected transition counts with the forward-backward algorithm."""
        max_length = len(lattice.allowed)
        num_labels = len(self.transitions)
        line, column = enumerate_groups(
            np.diff(find_run_starts(lattice.lines), append=len(lattice.lines))
        )
        width = column.max() + 1
        # Axes are (end offset, column, line, state). The last state is the outside label, which also pads short lines.
        scores = np.full(
            (max_length, width, line[-1] + 1, num_labels + 1), _IMPOSSIBLE_SCORE
        )
        scores[0, ..., num_labels] = 0
        for offset, allowed in enumerate(lattice.allowed):
            scores[offset, column[allowed], line[allowed], :num_labels] = self.scores(
                lattice, offset
            )[allowed]
        exp_transitions = np.exp(np.pad(self.transitions, (0, 1)).astype(np.float64))

        alpha_end, alpha_start, beta_end, beta_start = np.full(
            (4, width + max_length, *scores.shape[2:]), _IMPOSSIBLE_SCORE
        )
        alpha_end[0, :, num_labels], beta_end[width] = 0, 0
        for pos in range(width):
            alpha_start[pos] = _log_matmul(alpha_end[pos], exp_transitions)
            offsets = np.arange(min(max_length, pos + 1))
            alpha_end[pos + 1] = _logsumexp(
                alpha_start[pos - offsets] + scores[offsets, pos - offsets]
            )
        for pos in reversed(range(width)):
            beta_start[pos] = _logsumexp(
                scores[:, pos] + beta_end[pos + 1 : pos + 1 + max_length]
            )
            beta_end[pos] = _log_matmul(beta_start[pos], exp_transitions.T)

        log_z = _logsumexp(alpha_end[width].T)[:, None]
        segment_beta = beta_end[column + np.arange(max_length)[:, None] + 1, line]
        marginals = np.exp(
            alpha_start[column, line]
            - log_z[line]
            + scores[:, column, line]
            + segment_beta
        )
        pairwise_terms = np.exp(
            (alpha_end - log_z)[column, line, :num_labels, None]
            + beta_start[column, line, None, :num_labels]
        )
        return (
            marginals[..., :num_labels],
            pairwise_terms.sum(axis=0) * exp_transitions[:num_labels, :num_labels],
        )

    def _sum(self, slots: np.ndarray) -> np.ndarray:
        total = self.weights.take(slots[0], axis=0)
        for feature_slots in slots[1:]:
            total += self.weights.take(feature_slots, axis=0)
        return total

    def _scores(
        self,
        lattice: Lattice,
        offset: int,
        start_scores: np.ndarray,
        end_scores: np.ndarray,
    ) -> np.ndarray:
        scores = self._sum(lattice.whole[offset])
        scores += start_scores
        scores[: max(len(scores) - offset, 0)] += end_scores[offset:]
        return scores


def fit(
    batches: Sequence[tuple[Lattice, Sequence[Segment]]],
    num_labels: int,
    epochs: int,
    learning_rate: float = 0.6,
) -> SemiCrf:
    """Train with AdaGrad, maximising the conditional likelihood of each lattice's gold segments, which must be sorted."""
    model = SemiCrf(
        np.zeros((1 << SLOT_BITS, num_labels), np.float32),
        np.zeros((num_labels, num_labels), np.float32),
    )
    weight_grad_squares = np.ones_like(model.weights)
    transition_grad_squares = np.ones_like(model.transitions)
    for lattice, gold_segments in list(batches) * epochs:
        segment_grad, transition_grad = model.expectations(lattice)
        for previous, segment in zip([None, *gold_segments], gold_segments):
            segment_grad[segment.last - segment.first, segment.first, segment.kind] -= 1
            if (
                previous
                and previous.last + 1 == segment.first
                and lattice.allowed[1, previous.last]
            ):
                transition_grad[previous.kind, segment.kind] -= 1
        slots, weight_grad = _sum_gradients_by_slot(lattice, segment_grad)
        # Early in training almost every token is predicted as an entity. Without clipping, those large gradients would
        # drive the AdaGrad step size of frequent features to nearly zero.
        weight_grad = np.clip(weight_grad, -3, 3)
        transition_grad = np.clip(transition_grad, -3, 3)
        weight_grad_squares[slots] += weight_grad**2
        model.weights[slots] -= (
            learning_rate * weight_grad / np.sqrt(weight_grad_squares[slots])
        )
        transition_grad_squares += transition_grad**2
        model.transitions[...] -= (
            learning_rate * transition_grad / np.sqrt(transition_grad_squares)
        )
    return model


def _sum_gradients_by_slot(
    lattice: Lattice, segment_grad: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active slots and, for each slot, the summed gradients of the segments that use it."""
    end_grad = sum(
        np.roll(grad, offset, axis=0) for offset, grad in enumerate(segment_grad)
    )
    feature_groups = [
        (lattice.opening, segment_grad.sum(axis=0)),
        (lattice.closing, end_grad),
        *zip(lattice.whole, segment_grad),
    ]
    slots, inverse = np.unique(
        np.concatenate([slots for slots, _ in feature_groups], axis=None),
        return_inverse=True,
    )
    values = np.concatenate(
        [np.tile(grad.T, len(slots)) for slots, grad in feature_groups], axis=1
    )
    return slots, np.column_stack([np.bincount(inverse, row) for row in values])


def _logsumexp(values: np.ndarray) -> np.ndarray:
    maxima = values.max(axis=0)
    return maxima + np.log(np.exp(values - maxima).sum(axis=0))


def _log_matmul(values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    maxima = values.max(axis=1, keepdims=True)
    return maxima + np.log(np.exp(values - maxima) @ matrix)
