"""Shared training utilities: bounded sampling of labelled texts, activation functions and an optimizer."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import configure_text_session, uniform_hash
from tillhouse.operators.joins import lookup_join, semi_join


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, sample_size: int
) -> DataFrame:
    """Sample ``doc_id``, ``text`` and ``label`` for at most ``sample_size`` documents, roughly balanced by label.

    ``population`` is the total number of documents with the row's label. Rows with a null id, text or label are
    dropped. If an id has several labels or texts, the maximum is used. Sampling is deterministic, based on the ids.
    """
    configure_text_session(docs.sparkSession)
    texts = docs.select("doc_id", F.col("text").cast("string")).dropna()
    doc_labels = (
        labels.select("doc_id", label_column)
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(label_column).alias("label"))
    )
    doc_labels = semi_join(doc_labels, texts, "doc_id")
    with_population = lookup_join(
        doc_labels,
        doc_labels.groupBy("label").agg(F.count("*").alias("population")),
        ["label"],
    )
    # Approximate each row's rank within its label. Pre-filtering on it keeps the final top-k merge small.
    approx_rank = uniform_hash("doc_id") * F.col("population")
    sampled_labels = (
        with_population.filter(approx_rank < 2 * sample_size + 100)
        .orderBy(approx_rank, "doc_id")
        .limit(sample_size)
    )
    sampled_docs = texts.join(F.broadcast(sampled_labels), "doc_id")
    return sampled_docs.groupBy("doc_id", "label", "population").agg(
        F.max("text").alias("text")
    )


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis, keepdims=True))
    return weights / weights.sum(axis, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * logits) + 0.5


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) whose learning rate decays to zero over ``steps`` updates."""

    def __init__(self, parameters: Mapping[str, np.ndarray], rate: float, steps: int):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._done = 0
        self._moments = {
            name: (np.zeros_like(array), np.zeros_like(array))
            for name, array in parameters.items()
        }

    def update(self, gradients: Mapping[str, np.ndarray]) -> None:
        step_size = self._rate * (1 - self._done / self._steps)
        self._done += 1
        step_size *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._parameters[name][...] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
