"""Document toxicity scoring with a recurrent network over overlapping sliding windows.

Each word is represented by the word itself plus its prefix and suffix character n-grams, so the model generalizes to
unseen inflections. Each feature has a learned embedding and a log-count ratio (Wang and Manning, 2012), which lets the
network learn from few labels. A document's score is the maximum over its windows. Labels are per document, so training
alternates between selecting each document's most toxic window on the executors and fitting on the selected windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import checkpointed, apply_arrow_udf, expand_struct
from tillhouse.llm.recurrent import AttentiveGru
from tillhouse.llm.texts import (
    Block,
    blocks,
    enumerate_groups,
    map_blocks,
    sorted_distinct,
)
from tillhouse.llm.training import Adam, sample_labelled_documents, sigmoid

# Sliding window size and stride, in words.
WINDOW_SIZE = 32
WINDOW_STRIDE = 24

# Character n-gram lengths, in bytes.
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
SUFFIX_LENGTH = 3

EMBEDDING_DIM = 6
HIDDEN_UNITS = 12
# A word or n-gram must occur in at least this many training documents to enter the vocabulary.
MIN_DOCUMENT_FREQUENCY = 2
# A label says little about any single word of a very long text. Texts longer than this multiple of the sample's mean
# length are down-weighted in the counts, in inverse proportion to their length.
FULL_WEIGHT_LENGTHS = 4

# Weights are quantized to multiples of this step, so their sums are exact regardless of summation order.
_WEIGHT_STEP = 1 / 256
_TEXTS_PER_TASK = 500
_TRAINING_BATCH_SIZE = 64
_SCORING_BATCH_SIZE = 512


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier.

    ``ratios`` and ``embeddings`` have one row per vocabulary hash in ``known``, plus a final out-of-vocabulary row.
    A model trained without both classes has no network and assigns every text the score ``prevalence``.
    """

    prevalence: float
    known: np.ndarray | None = None
    ratios: np.ndarray | None = None
    embeddings: np.ndarray | None = None
    network: AttentiveGru | None = None


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 4_000,
    vocabulary_size: int = 1 << 20,
    passes: int = 3,
    steps: int = 80,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the ``toxic`` column (1 or 0) of ``labels``, using at most ``sample_size`` untruncated documents.

    The vocabulary is the top ``vocabulary_size`` words and n-grams by document frequency. Null labels are ignored, and
    a document with conflicting labels is treated as toxic. Each of the ``passes`` selects one window per document (the
    last one on ties) and then runs ``steps`` gradient updates.
    """
    sampled_docs = sample_labelled_documents(
        docs, labels, "toxic", sample_size
    ).repartition(max(sample_size // _TEXTS_PER_TASK, 1))
    sample = checkpointed(
        sampled_docs.withColumns(
            {"toxic": F.expr("boolean(label)"), "text": F.make_valid_utf8("text")}
        )
    )
    class_sizes = {
        row.toxic: row
        for row in sample.groupBy("toxic")
        .agg(F.count("*"), F.max("population"))
        .collect()
    }
    if len(class_sizes) < 2:
        return ToxicityModel(float(True in class_sizes))
    toxic_fraction, prevalence = (
        class_sizes[True][i] / (class_sizes[True][i] + class_sizes[False][i])
        for i in (1, 2)
    )
    vocabulary, counts = _compute_document_frequencies(sample, vocabulary_size)
    # Leave-one-out: exclude each training text from the counts used to score it, as is the case for unseen texts.
    ratios_by_label = [
        _log_count_ratios(counts - held_out, toxic_fraction) for held_out in np.eye(2)
    ]
    embeddings, network = _fit(
        sample, vocabulary, ratios_by_label, passes, steps, np.random.default_rng(seed)
    )
    # Training batches were class-balanced, so add the true prior log-odds to the bias.
    network.bias[0] += np.log(prevalence / (1 - prevalence))
    return ToxicityModel(
        prevalence,
        vocabulary,
        _log_count_ratios(counts, toxic_fraction),
        embeddings,
        network,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the row is toxic, computed only from its full ``text``.

    With a trained network, a text that is null or has no words scores 0. Long texts are not truncated, so a task needs
    about thirty times the size of its longest text in memory.
    """
    if model.network is None:
        return docs.withColumn("score", F.lit(model.prevalence))

    def score_batch(texts: pa.Array) -> pa.Array:
        vocab_index = pd.Index(model.known)
        return map_blocks(
            lambda block: {"score": _scores(model, vocab_index, _TokenizedBlock(block))}
        )(pc.utf8_lower(texts))

    return expand_struct(
        docs,
        apply_arrow_udf(
            score_batch, "score double", F.make_valid_utf8(F.col("text").cast("string"))
        ),
    )


class _TokenizedBlock:
    """A block's tokens: ``codes`` dictionary-encodes them, and ``features`` has a row of hashes per distinct token."""

    def __init__(self, block: Block):
        is_boundary = np.diff(
            block.within("a", "z") | block.within("0", "9") | (block.data > 127),
            prepend=False,
        )
        starts, ends = np.flatnonzero(is_boundary).reshape(-1, 2).T.copy()
        encoded = pc.dictionary_encode(block.hashes(starts, ends))
        self.counts = block.counts(starts)
        self.codes = encoded.indices.to_numpy()

        occurrence_indices = np.empty(len(encoded.dictionary), np.intp)
        occurrence_indices[self.codes] = np.arange(len(starts))
        starts, ends = starts[occurrence_indices], ends[occurrence_indices]
        spans = [
            (starts, np.minimum(starts + length, ends)) for length in PREFIX_LENGTHS
        ]
        spans.append((np.maximum(ends - SUFFIX_LENGTH, starts), ends))
        # An n-gram that spans a whole word hashes differently from the same characters inside a longer word.
        ngram_hashes = [
            block.hashes(lo, hi) + (hi - lo < ends - starts) for lo, hi in spans
        ]
        self.features = np.column_stack([encoded.dictionary.to_numpy(), *ngram_hashes])
        self.features += 2 * np.arange(self.features.shape[1], dtype=np.uint64)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's token codes, padded with -1, and the number of windows per text (at least one)."""
        window_counts = (
            np.maximum(-(-(self.counts - WINDOW_SIZE) // WINDOW_STRIDE), 0) + 1
        )
        text_indices, window_indices = enumerate_groups(window_counts)
        ends = np.cumsum(self.counts)[text_indices, None]
        positions = (
            ends
            - self.counts[text_indices, None]
            + WINDOW_STRIDE * window_indices[:, None]
            + np.arange(WINDOW_SIZE)
        )
        return (
            np.append(self.codes, -1)[np.where(positions < ends, positions, -1)],
            window_counts,
        )


def _inputs(
    embeddings: np.ndarray, features: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Concatenate each word's embedding, the sum of its n-gram embeddings, and its features' log-count ratios."""
    word_embeddings, *ngram_embeddings = (
        embeddings.take(column, axis=0) for column in np.moveaxis(features, -1, 0)
    )
    return np.concatenate([word_embeddings, sum(ngram_embeddings), ratios], axis=-1)


def _predict_logits(
    network: AttentiveGru, inputs: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    batches = np.split(
        windows.T, range(_SCORING_BATCH_SIZE, len(windows), _SCORING_BATCH_SIZE), axis=1
    )
    return np.concatenate(
        [network.logits(inputs.take(batch, axis=0), batch >= 0) for batch in batches]
    )


def _lookup_feature_indices(features: np.ndarray, vocab_index: pd.Index) -> np.ndarray:
    """Map each hash to its vocabulary index (-1 if out of vocabulary) and append a padding row of -1."""
    padding = np.full((1, features.shape[1]), -1)
    return np.concatenate(
        [vocab_index.get_indexer(features.ravel()).reshape(features.shape), padding]
    )


def _scores(
    model: ToxicityModel, vocab_index: pd.Index, tokens: _TokenizedBlock
) -> np.ndarray:
    features = _lookup_feature_indices(tokens.features, vocab_index)
    windows, window_counts = tokens.windows()
    logits = _predict_logits(
        model.network,
        _inputs(model.embeddings, features, model.ratios[features]),
        windows,
    )
    max_logits = np.maximum.reduceat(
        logits, np.cumsum(window_counts) - window_counts
    ).astype(np.float64)
    return np.where(tokens.counts > 0, sigmoid(max_logits).round(4), 0.0)


def _blocks_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, pa.Array, Block]]:
    """Split the texts into single-label blocks and yield the label, document ids and block for each."""
    for batch in batches:
        for toxic in (False, True):
            label_batch = batch.filter(pc.equal(batch["toxic"], toxic))
            for offset, block in blocks(pc.utf8_lower(label_batch["text"])):
                yield toxic, label_batch["doc_id"][offset : offset + len(block)].cast(
                    pa.int64()
                ), block


def _compute_document_frequencies(
    sample: DataFrame, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary hashes and their weighted (clean, toxic) document frequencies.

    The frequencies end with an extra row of zeros for out-of-vocabulary features.
    """
    full_weight_bytes = FULL_WEIGHT_LENGTHS * (
        sample.agg(F.avg(F.octet_length("text"))).first()[0] or 0
    )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for toxic, doc_ids, block in _blocks_by_label(batches):
            tokens = _TokenizedBlock(block)
            raw_weights = full_weight_bytes / np.maximum(block.ends - block.starts, 1)
            weights = np.ceil(np.minimum(raw_weights, 1) / _WEIGHT_STEP) * _WEIGHT_STEP
            doc_token_pairs = sorted_distinct(
                np.repeat(np.arange(len(doc_ids)), tokens.counts) << 32 | tokens.codes
            )
            for column in tokens.features.T:
                hashes, hash_indices = np.unique(column, return_inverse=True)
                doc_hash_pairs = sorted_distinct(
                    doc_token_pairs >> 32 << 32
                    | hash_indices[doc_token_pairs & 0xFFFFFFFF]
                )
                doc_freqs = np.bincount(
                    doc_hash_pairs & 0xFFFFFFFF, weights[doc_hash_pairs >> 32]
                ).astype(np.float64)
                yield pa.record_batch(
                    {
                        "hash": hashes.view(np.int64),
                        "texts": doc_freqs,
                        "toxic": doc_freqs * toxic,
                    }
                )

    by_hash = sample.mapInArrow(
        count_features, "hash long, texts double, toxic double"
    ).groupBy("hash")
    totals = by_hash.agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    top_features = (
        totals.where(F.col("texts") >= MIN_DOCUMENT_FREQUENCY)
        .orderBy(F.desc("texts"), "hash")
        .limit(vocabulary_size)
    )
    vocabulary, total_freqs, toxic_freqs = (
        column.to_numpy() for column in top_features.toArrow().columns
    )
    return vocabulary.view(np.uint64), np.concatenate(
        [np.column_stack([total_freqs - toxic_freqs, toxic_freqs]), [[0, 0]]]
    )


def _log_count_ratios(counts: np.ndarray, toxic_fraction: float) -> np.ndarray:
    """Return each feature's toxic-to-clean log-count ratio, minus one standard error, clipped at zero and halved."""
    clean, toxic = (np.maximum(counts, 0) + [1 - toxic_fraction, toxic_fraction]).T
    ratios = (
        np.log(toxic / toxic_fraction)
        - np.log(clean / (1 - toxic_fraction))
        - np.sqrt(1 / toxic + 1 / clean)
    )
    return np.where(
        counts.sum(axis=1) >= MIN_DOCUMENT_FREQUENCY, np.maximum(ratios, 0) / 2, 0
    ).astype(np.float32)


def _select_most_toxic_windows(
    sample: DataFrame,
    vocabulary: np.ndarray,
    ratios: list[np.ndarray],
    model_state: tuple[np.ndarray, AttentiveGru] | None,
) -> list[np.ndarray]:
    """Return the feature indices of each text's most toxic window, as one texts x words x features array per class.

    The clean class comes first. Without a trained model, the window containing the word with the highest summed
    log-count ratio is selected. Padding is -2, to distinguish it from out-of-vocabulary words.
    """
    broadcast_state = sample.sparkSession.sparkContext.broadcast(
        (vocabulary, ratios, model_state and model_state[0])
    )
    network = model_state and model_state[1]

    def select_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ratios_by_label, embeddings = broadcast_state.value
        vocab_index = pd.Index(hashes)
        for toxic, doc_ids, block in _blocks_by_label(batches):
            tokens = _TokenizedBlock(block)
            features, (windows, window_counts) = (
                _lookup_feature_indices(tokens.features, vocab_index),
                tokens.windows(),
            )
            feature_ratios = ratios_by_label[toxic][features]
            if network:
                scores = _predict_logits(
                    network, _inputs(embeddings, features, feature_ratios), windows
                )
            else:
                scores = feature_ratios.sum(axis=1)[windows].max(axis=1)
            features[-1] = -2
            top_windows = [
                window.tobytes()
                for window in features.astype(np.int32)[
                    windows[_argmax_per_group(scores, window_counts)]
                ]
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "toxic": [toxic] * len(doc_ids),
                    "window": top_windows,
                }
            )

    selected = (
        sample.mapInArrow(select_windows, "doc_id long, toxic boolean, window binary")
        .toArrow()
        .sort_by("doc_id")
    )
    broadcast_state.unpersist()
    windows = np.frombuffer(b"".join(selected["window"].to_pylist()), np.int32).reshape(
        len(selected), WINDOW_SIZE, -1
    )
    return [windows[selected["toxic"].to_numpy() == toxic] for toxic in (False, True)]


def _fit(
    sample: DataFrame,
    vocabulary: np.ndarray,
    ratios: list[np.ndarray],
    passes: int,
    steps: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, AttentiveGru]:
    embeddings = np.zeros((len(vocabulary) + 1, EMBEDDING_DIM), np.float32)
    network = AttentiveGru.untrained(
        2 * EMBEDDING_DIM + len(PREFIX_LENGTHS) + 2, HIDDEN_UNITS, rng
    )
    optimizer = Adam(vars(network), 0.03, passes * steps)
    labels = np.repeat(np.float32([0, 1]), _TRAINING_BATCH_SIZE // 2)
    all_clean_windows = []
    for pass_index in range(passes):
        clean_windows, toxic_windows = _select_most_toxic_windows(
            sample, vocabulary, ratios, (embeddings, network) if pass_index else None
        )
        # Every window of a clean text is clean, so windows from earlier passes remain valid negative examples.
        all_clean_windows.append(clean_windows)
        windows_by_label = [np.concatenate(all_clean_windows), toxic_windows]
        for _ in range(steps):
            half_batches = [
                rng.choice(candidates, _TRAINING_BATCH_SIZE // 2).swapaxes(0, 1)
                for candidates in windows_by_label
            ]
            is_word, features = np.hstack(half_batches)[..., 0] >= -1, np.maximum(
                np.hstack(half_batches), -1
            )
            feature_ratios = np.hstack(
                [
                    label_ratios[indices]
                    for label_ratios, indices in zip(ratios, np.hsplit(features, 2))
                ]
            )
            gradients, input_gradients = network.gradients(
                _inputs(embeddings, features, feature_ratios), is_word, labels
            )
            optimizer.update(gradients)
            _update_embeddings(embeddings, features, input_gradients)
    return embeddings, network


def _argmax_per_group(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the index of the maximum value in each consecutive group of the given sizes."""
    return np.lexsort((values, np.repeat(np.arange(len(sizes)), sizes)))[
        np.cumsum(sizes) - 1
    ]


def _update_embeddings(
    embeddings: np.ndarray, features: np.ndarray, input_gradients: np.ndarray
) -> None:
    """Apply a plain SGD step, which keeps updates to rare words small enough to avoid overfitting."""
    np.subtract.at(embeddings, features[..., 0], input_gradients[..., :EMBEDDING_DIM])
    np.subtract.at(
        embeddings,
        features[..., 1:],
        input_gradients[..., None, EMBEDDING_DIM : 2 * EMBEDDING_DIM]
        / len(PREFIX_LENGTHS),
    )
    embeddings[-1] = 0
