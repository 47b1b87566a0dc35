"""Language identification with a byte-level convolutional neural network (after Kim, 2014).

Each fixed-length window is classified by convolution filters of several widths, followed by max pooling and a softmax
layer. The prediction for a text is the length-weighted mean over all its windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import apply_arrow_udf, temp_column_name, expand_struct
from tillhouse.llm.texts import Block, enumerate_groups, map_blocks
from tillhouse.llm.training import Adam, sample_labelled_documents, softmax

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

KERNEL_WIDTHS = (1, 2, 3, 4)
MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
# Bytes between window starts. Windows overlap just enough for every filter to cover every position.
STRIDE = 64
WINDOW_BYTES = STRIDE + MAX_KERNEL_WIDTH - 1

_TRAINING_BATCH_SIZE = 128
_SCORING_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the language identification network.

    ``taps[offset, byte]`` holds each filter's convolution weight for a byte at that offset. ``output`` and ``bias`` are
    the parameters of the output layer.
    """

    languages: tuple[str, ...]
    taps: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def pair_tables(self) -> list[np.ndarray]:
        """Build lookup tables of summed weights indexed by byte pair, which halves the lookups during inference."""
        return [
            (self.taps[offset][:, None] + self.taps[offset + 1]).reshape(1 << 16, -1)
            for offset in range(0, MAX_KERNEL_WIDTH, 2)
        ]

    def probabilities(
        self, windows: np.ndarray, lookup_tables: list[np.ndarray]
    ) -> np.ndarray:
        byte_pairs = np.ascontiguousarray(
            (windows[:, :-1].astype(np.intp) << 8 | windows[:, 1:]).T
        )
        pooled = np.zeros((len(windows), self.taps.shape[2]), np.float32)
        for position in range(STRIDE):
            activations = lookup_tables[0].take(byte_pairs[position], axis=0)
            for i, table in enumerate(lookup_tables[1:], 1):
                activations += table.take(byte_pairs[position + 2 * i], axis=0)
            np.maximum(pooled, activations, out=pooled)
        return softmax(pooled @ self.output + self.bias)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss. They flow only through each filter's argmax position."""
        activations = sum(
            self.taps[offset][windows[:, offset : offset + STRIDE]]
            for offset in range(MAX_KERNEL_WIDTH)
        )
        max_positions = activations.argmax(axis=1)
        pooled = np.maximum(activations.max(axis=1), 0)
        grad_logits = softmax(pooled @ self.output + self.bias)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)

        grad_pooled = grad_logits @ self.output.T * (pooled > 0)
        grad_taps = np.zeros_like(self.taps)
        for offset in range(MAX_KERNEL_WIDTH):
            input_bytes = np.take_along_axis(windows, max_positions + offset, axis=1)
            np.add.at(
                grad_taps[offset],
                (input_bytes, np.arange(pooled.shape[1])),
                grad_pooled,
            )
        return {
            "taps": grad_taps * _build_kernel_mask(pooled.shape[1]),
            "output": pooled.T @ grad_logits,
            "bias": grad_logits.sum(axis=0),
        }


def train_language_model(
    docs: DataFrame,
    sample_size: int = 8_000,
    windows_per_text: int = 6,
    filters_per_width: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    Uses ``windows_per_text`` windows from each of at most ``sample_size`` documents. Rows with a null id, a null
    language or no letters are excluded. If no rows remain, the model has no languages.
    """

    def sample_windows(block: Block) -> dict[str, object]:
        windows, _, window_counts = _split_into_windows(block)
        relative_positions = (np.arange(windows_per_text) + 0.5) / windows_per_text
        indices = (np.cumsum(window_counts) - window_counts)[:, None] + (
            window_counts[:, None] * relative_positions
        ).astype(np.intp)
        return {"windows": [rows.tobytes() for rows in windows[indices]]}

    valid_df = docs.filter(F.col("text").cast("string").rlike(LETTER_PATTERN))
    sample_df = sample_labelled_documents(
        valid_df,
        docs.select("doc_id", F.col("lang").cast("string")),
        "lang",
        sample_size,
    )
    windows_df = expand_struct(
        sample_df, apply_arrow_udf(map_blocks(sample_windows), "windows binary", "text")
    )
    table = windows_df.select("doc_id", "label", "windows").toArrow().sort_by("doc_id")
    languages, labels = np.unique(table["label"].to_numpy(), return_inverse=True)
    windows = np.frombuffer(b"".join(table["windows"].to_pylist()), np.uint8).reshape(
        -1, WINDOW_BYTES
    )
    return _fit(
        windows,
        np.repeat(labels, windows_per_text),
        tuple(languages),
        filters_per_width,
        steps,
        seed,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only each row's full ``text``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the first language in code-point order. Long texts are not truncated, so memory use per task is about
    10 times the size of its longest text.
    """
    default_prediction = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return expand_struct(docs, default_prediction)

    def predict_batch(texts: pa.Array) -> pa.Array:
        lookup_tables = model.pair_tables()
        return map_blocks(lambda block: _predict(model, lookup_tables, block))(texts)

    temp_col = temp_column_name()
    text = F.col("text").cast("string")
    predictions_df = docs.withColumn(
        temp_col, apply_arrow_udf(predict_batch, "lang_pred string, score double", text)
    )
    return expand_struct(
        predictions_df,
        F.when(text.rlike(LETTER_PATTERN), F.col(temp_col)).otherwise(
            default_prediction
        ),
    ).drop(temp_col)


def _split_into_windows(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the zero-padded windows, their unpadded byte lengths and the window count per text (at least one)."""
    window_counts = np.maximum(-(-(block.ends - block.starts) // STRIDE), 1)
    text_indices, window_indices = enumerate_groups(window_counts)
    starts = block.starts[text_indices] + STRIDE * window_indices
    lengths = np.minimum(block.ends[text_indices] - starts, WINDOW_BYTES).astype(
        np.uint8
    )
    windows = sliding_window_view(
        np.append(block.data, np.zeros(WINDOW_BYTES, np.uint8)), WINDOW_BYTES
    )[starts]
    return (
        windows * (np.arange(WINDOW_BYTES, dtype=np.uint8) < lengths[:, None]),
        lengths,
        window_counts,
    )


def _predict(
    model: LanguageModel, lookup_tables: list[np.ndarray], block: Block
) -> dict[str, object]:
    windows, lengths, window_counts = _split_into_windows(block)
    batches = np.split(
        windows, range(_SCORING_BATCH_SIZE, len(windows), _SCORING_BATCH_SIZE)
    )
    weighted_probs = np.concatenate(
        [model.probabilities(batch, lookup_tables) for batch in batches]
    ) * (lengths[:, None] + 1e-9)
    totals = np.add.reduceat(weighted_probs, np.cumsum(window_counts) - window_counts)
    return {
        "lang_pred": pa.array(model.languages).take(totals.argmax(axis=1)),
        "score": (totals.max(axis=1) / totals.sum(axis=1)).round(4),
    }


def _build_kernel_mask(num_filters: int) -> np.ndarray:
    """Return a mask indicating, per offset and filter, whether the offset is within the filter's kernel width."""
    return np.arange(MAX_KERNEL_WIDTH)[:, None, None] < np.repeat(
        KERNEL_WIDTHS, num_filters // len(KERNEL_WIDTHS)
    )


def _fit(
    windows: np.ndarray,
    labels: np.ndarray,
    languages: tuple[str, ...],
    filters_per_width: int,
    steps: int,
    seed: int,
) -> LanguageModel:
    rng = np.random.default_rng(seed)
    num_filters = filters_per_width * len(KERNEL_WIDTHS)
    parameters = {
        "taps": (
            rng.normal(0, 0.1, (MAX_KERNEL_WIDTH, 256, num_filters))
            * _build_kernel_mask(num_filters)
        ).astype(np.float32),
        "output": rng.normal(0, 0.1, (num_filters, len(languages))).astype(np.float32),
        "bias": np.zeros(len(languages), np.float32),
    }
    model = LanguageModel(languages, **parameters)
    optimizer = Adam(parameters, 0.03, steps)
    for _ in range(steps if len(languages) > 1 else 0):
        batch_indices = rng.integers(len(windows), size=_TRAINING_BATCH_SIZE)
        # Randomly truncate about half of the windows so the network also learns to classify short texts.
        lengths = rng.integers(8, 2 * WINDOW_BYTES, size=(_TRAINING_BATCH_SIZE, 1))
        optimizer.update(
            model.gradients(
                windows[batch_indices] * (np.arange(WINDOW_BYTES) < lengths),
                labels[batch_indices],
            )
        )
    return model
