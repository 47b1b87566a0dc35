"""A bidirectional GRU (Cho et al., 2014) with attention pooling that outputs one logit per window.

Inputs have shape (position, window, feature). Internally the window axis is last, so each gate is contiguous in memory.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.training import sigmoid, softmax

_DIRECTIONS = (slice(None), slice(None, None, -1))


@dataclass(frozen=True)
class AttentiveGru:
    """A bidirectional GRU with input weights ``feed``, recurrent weights ``loop`` and gate biases ``offset``.

    Each stacks the rows for the update gate, reset gate and candidate state, per direction.
    """

    feed: np.ndarray
    loop: np.ndarray
    offset: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "AttentiveGru":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.5 / np.sqrt(shape[-1]), shape).astype(np.float32)

        return cls(
            feed=init_weights(2, 3 * hidden_size, input_size),
            loop=init_weights(2, 3 * hidden_size, hidden_size),
            offset=np.zeros((2, 3 * hidden_size, 1), np.float32),
            attention=init_weights(2 * hidden_size),
            output=init_weights(2 * hidden_size),
            bias=np.zeros(1, np.float32),
        )

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return one logit per window. ``mask`` is true for positions to attend to and false for padding."""
        _, attn_weights, position_logits = self._forward(inputs, mask, (None, None))
        return (attn_weights * position_logits).sum(axis=0) + self.bias

    def gradients(
        self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to the parameters and the inputs."""
        caches = ([], [])
        states, attn_weights, position_logits = self._forward(inputs, mask, caches)
        pooled = (attn_weights * position_logits).sum(axis=0)
        d_logits = (sigmoid(pooled + self.bias) - labels) / len(labels)
        d_position_logits = attn_weights * d_logits
        d_scores = d_position_logits * (position_logits - pooled)
        d_states = (
            self.output[:, None] * d_position_logits[:, None]
            + self.attention[:, None] * d_scores[:, None]
        )

        gradients = {
            name: np.zeros_like(getattr(self, name))
            for name in ("feed", "loop", "offset")
        }
        d_inputs = np.zeros_like(inputs)
        for direction, (order, d_hidden) in enumerate(
            zip(_DIRECTIONS, np.split(d_states, 2, axis=1))
        ):
            d_input_projs, gradients["loop"][direction] = _gru_backward(
                self.loop[direction], caches[direction], d_hidden[order]
            )
            gradients["feed"][direction] = (d_input_projs[order] @ inputs).sum(axis=0)
            gradients["offset"][direction, :, 0] = d_input_projs.sum(axis=(0, 2))
            d_inputs += d_input_projs[order].mT @ self.feed[direction]
        gradients["attention"] = np.einsum("tub,tb->u", states, d_scores)
        gradients["output"] = np.einsum("tub,tb->u", states, d_position_logits)
        gradients["bias"] = d_logits.sum(keepdims=True)
        return gradients, d_inputs

    def _forward(
        self, inputs: np.ndarray, mask: np.ndarray, caches: tuple
    ) -> tuple[np.ndarray, ...]:
        """Return the hidden states, attention weights and per-position logits."""
        states = np.empty(
            (len(inputs), len(self.output), inputs.shape[1]), inputs.dtype
        )
        for direction, (order, hidden) in enumerate(
            zip(_DIRECTIONS, np.split(states, 2, axis=1))
        ):
            input_projs = self.feed[direction] @ inputs.mT
            input_projs += self.offset[direction]
            _gru_forward(
                self.loop[direction],
                input_projs[order],
                hidden[order],
                caches[direction],
            )
        attn_weights = softmax(np.where(mask, self.attention @ states, -1e4), axis=0)
        return states, attn_weights, self.output @ states


def _gru_forward(
    recurrent_weights: np.ndarray,
    input_projs: np.ndarray,
    states: np.ndarray,
    cache: list | None,
) -> None:
    """Fill ``states`` in place, saving the activations needed for backpropagation in ``cache`` if given."""
    hidden_size = recurrent_weights.shape[1]
    state = np.zeros_like(states[0])
    for position, input_proj in enumerate(input_projs):
        hidden_proj = recurrent_weights @ state
        gates = sigmoid(input_proj[: 2 * hidden_size] + hidden_proj[: 2 * hidden_size])
        update = gates[:hidden_size]
        reset = gates[hidden_size:]
        candidate = np.tanh(
            input_proj[2 * hidden_size :] + reset * hidden_proj[2 * hidden_size :]
        )
        if cache is not None:
            cache.append(
                (state, update, reset, candidate, hidden_proj[2 * hidden_size :])
            )
        state = np.add(state, update * (candidate - state), out=states[position])


def _gru_backward(
    recurrent_weights: np.ndarray, cache: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time and return the gradients of the input projections and the recurrent weights."""
    d_input_projs = []
    d_recurrent_weights = np.zeros_like(recurrent_weights)
    d_next = 0
    for (prev_state, update, reset, candidate, hidden_proj), d_state in zip(
        reversed(cache), d_states[::-1]
    ):
        d_state = d_state + d_next
        d_candidate = d_state * update * (1 - candidate * candidate)
        d_gates = [
            d_state * (candidate - prev_state) * update * (1 - update),
            d_candidate * hidden_proj * reset * (1 - reset),
        ]
        d_hidden_proj = np.concatenate([*d_gates, d_candidate * reset])
        d_input_projs.append(np.concatenate([*d_gates, d_candidate]))
        d_recurrent_weights += d_hidden_proj @ prev_state.T
        d_next = d_state * (1 - update) + recurrent_weights.T @ d_hidden_proj
    return np.stack(d_input_projs[::-1]), d_recurrent_weights
