from random import Random

import numpy as np
import pytest

from tests.llm.corpus import SYLLABLES, documents, collect_sorted, generate_text, table
from tillhouse.llm.language import (
    STRIDE,
    MAX_KERNEL_WIDTH,
    KERNEL_WIDTHS,
    WINDOW_BYTES,
    LanguageModel,
    identify_languages,
    train_language_model,
)


@pytest.fixture(scope="module")
def labelled():
    rng = Random(5)
    rows = [
        {"text": generate_text(rng, rng.randint(5, 60), lang), "lang": lang}
        for lang in list(SYLLABLES) * 40
    ]
    rows += [
        {"text": None, "lang": "textless"},
        {"text": "12 34", "lang": "letterless"},
        {"text": "unlabelled"},
    ]
    return [{"doc_id": doc_id, **row} for doc_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return train_language_model(table(spark, labelled), sample_size=90, steps=100)


def reference_probabilities(model: LanguageModel, window: bytes) -> np.ndarray:
    activations = [
        sum(
            model.taps[offset, window[pos + offset]]
            for offset in range(MAX_KERNEL_WIDTH)
        )
        for pos in range(STRIDE)
    ]
    exp_logits = np.exp(
        np.maximum(np.max(activations, axis=0), 0).astype(float) @ model.output
        + model.bias
    )
    return exp_logits / exp_logits.sum()


def test_predictions_match_reference_implementation(spark, model):
    rng = Random(8)
    texts = [
        f"{generate_text(rng, size, 'north')} {generate_text(rng, 30 - size, 'east')}"
        for size in range(0, 30, 3)
    ]
    texts += ["a", "la" * 32, "la" * 32 + "x"]
    expected = []
    for data in map(str.encode, texts):
        windows = [
            data[start : start + WINDOW_BYTES] for start in range(0, len(data), STRIDE)
        ]
        votes = sum(
            len(window)
            * reference_probabilities(model, window.ljust(WINDOW_BYTES, b"\0"))
            for window in windows
        )
        expected.append(
            (
                model.languages[votes.argmax()],
                pytest.approx(votes.max() / votes.sum(), abs=1e-3),
            )
        )
    assert (
        collect_sorted(
            identify_languages(documents(spark, texts), model), "lang_pred", "score"
        )
        == expected
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(9)
    kernel_mask = np.arange(MAX_KERNEL_WIDTH)[:, None, None] < np.array(KERNEL_WIDTHS)
    taps, output, bias = (
        rng.normal(0, 0.3, shape) for shape in [(MAX_KERNEL_WIDTH, 256, 4), (4, 3), 3]
    )
    network = LanguageModel(("a", "b", "c"), taps * kernel_mask, output, bias)
    windows = rng.integers(8, size=(3, WINDOW_BYTES), dtype=np.uint8)
    labels = np.array([0, 2, 1])

    def compute_perturbed_loss(array: np.ndarray, index: tuple, delta: float) -> float:
        array[index] += delta
        label_probs = [
            reference_probabilities(network, bytes(window))[label]
            for window, label in zip(windows, labels)
        ]
        array[index] -= delta
        return -np.mean(np.log(label_probs))

    for name, gradient in network.gradients(windows, labels).items():
        array = getattr(network, name)
        for index in map(tuple, np.argwhere(array[:, :8] if name == "taps" else array)):
            numerical_gradient = (
                compute_perturbed_loss(array, index, 1e-6)
                - compute_perturbed_loss(array, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-6)


def test_ties_resolve_to_first_language(spark):
    uniform_model = LanguageModel(
        ("de", "en"),
        np.zeros((MAX_KERNEL_WIDTH, 256, 4), np.float32),
        np.zeros((4, 2)),
        np.zeros(2),
    )
    assert collect_sorted(
        identify_languages(documents(spark, ["word"]), uniform_model),
        "lang_pred",
        "score",
    ) == [("de", 0.5)]


def test_classifies_held_out_texts(spark, model):
    rng, languages = Random(6), list(SYLLABLES) * 50
    docs = documents(
        spark,
        [generate_text(rng, rng.randint(3, 100), language) for language in languages],
    )
    assert model.languages == tuple(sorted(SYLLABLES))
    actual = collect_sorted(
        identify_languages(docs, model), "lang_pred", "score BETWEEN 0.5 AND 1"
    )
    assert actual == [(language, True) for language in languages]


def test_prediction_uses_entire_text(spark, model):
    rng = Random(7)
    docs = documents(
        spark,
        [
            f"{generate_text(rng, 50_000, 'north')} {generate_text(rng, 150_000, 'south')}"
        ],
    )
    assert collect_sorted(identify_languages(docs, model), "lang_pred", "score") == [
        ("south", pytest.approx(0.75, abs=0.05))
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 + 3 = 15 😀 ²"]
    assert (
        collect_sorted(
            identify_languages(documents(spark, texts), model), "lang_pred", "score"
        )
        == [("und", 0.0)] * 4
    )


def test_training_does_not_depend_on_partitions(spark, labelled, model):
    retrained_model = train_language_model(
        table(spark, labelled[::-1], partitions=5), sample_size=90, steps=100
    )
    assert np.array_equal(retrained_model.taps, model.taps)


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = documents(spark, ["some words"])
    assert collect_sorted(
        identify_languages(docs, train_language_model(docs)), "lang_pred", "score"
    ) == [("und", 0.0)]
