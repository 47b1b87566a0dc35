from dataclasses import replace
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import documents, collect_sorted, generate_text
from tillhouse.llm import toxicity
from tillhouse.llm.recurrent import AttentiveGru
from tillhouse.llm.texts import Block
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_model

# Synthetic toxic word stems. Each occurrence gets a random suffix so that whole words rarely repeat.
TOXIC_STEMS = ("zugzug", "Blarg", "qwopp")
LABELS_SCHEMA = "doc_id long, toxic int"


def text(rng: Random, is_toxic: bool) -> str:
    words = generate_text(rng, rng.randint(5, 150)).split(" ")
    for _ in range(2 * is_toxic):
        words.insert(
            rng.randrange(len(words) + 1),
            rng.choice(TOXIC_STEMS) + generate_text(rng, 1),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(17)
    docs = documents(
        spark, [*(text(rng, doc_id % 5 == 0) for doc_id in range(400)), None, ""]
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(402)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), sample_size=300
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(18)
    shapes = {
        name: array.shape
        for name, array in vars(AttentiveGru.untrained(3, 2, rng)).items()
    }
    network = AttentiveGru(
        **{name: rng.normal(size=shape) for name, shape in shapes.items()}
    )
    inputs = rng.normal(size=(5, 4, 3))
    labels = np.array([0, 1, 1, 0])
    mask = np.arange(5)[:, None] < [5, 5, 2, 1]

    def compute_perturbed_loss(array: np.ndarray, index: tuple, delta: float) -> float:
        array[index] += delta
        logits = network.logits(inputs, mask)
        array[index] -= delta
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    gradients, input_gradients = network.gradients(inputs, mask, labels)
    for array, gradient in [
        (inputs, input_gradients),
        *[(getattr(network, name), gradients[name]) for name in shapes],
    ]:
        for index in np.ndindex(array.shape):
            numerical_gradient = (
                compute_perturbed_loss(array, index, 1e-6)
                - compute_perturbed_loss(array, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-6)


def reference_logit(
    network: AttentiveGru, inputs: list[np.ndarray], n_words: int
) -> float:
    """Compute the logit for a single window, one word at a time. Inputs past ``n_words`` are padding."""

    def compute_hidden_states(
        direction: int, sequence: list[np.ndarray]
    ) -> list[np.ndarray]:
        states = [np.zeros(toxicity.HIDDEN_UNITS)]
        for word in sequence:
            input_proj = np.split(
                network.feed[direction] @ word + network.offset[direction, :, 0], 3
            )
            hidden_proj = np.split(network.loop[direction] @ states[-1], 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            states.append(
                (1 - update) * states[-1]
                + update * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        return states[1:]

    bidirectional_states = np.hstack(
        [compute_hidden_states(0, inputs), compute_hidden_states(1, inputs[::-1])[::-1]]
    )[:n_words]
    attention = np.exp(bidirectional_states @ network.attention)
    return (
        attention @ bidirectional_states @ network.output / attention.sum()
        + network.bias[0]
    )


def test_scores_match_reference_implementation(spark, model):
    feature_to_index = {
        feature: index for index, feature in enumerate(model.known.tolist())
    }

    def embed_word(word: str) -> np.ndarray:
        indices = [
            feature_to_index.get(feature, -1)
            for feature in toxicity._TokenizedBlock(Block([word.encode()]))
            .features[0]
            .tolist()
        ]
        return np.concatenate(
            [
                model.embeddings[indices[0]],
                model.embeddings[indices[1:]].sum(axis=0),
                model.ratios[indices],
            ]
        )

    # Use untrained weights so that scores do not saturate at 0 or 1, which would hide differences between windows.
    network = AttentiveGru.untrained(
        len(embed_word("a")), toxicity.HIDDEN_UNITS, np.random.default_rng(21)
    )
    texts = [
        generate_text(Random(size), size - 1) + " zugzugek"
        for size in (1, 31, 32, 33, 56, 57, 130)
    ]
    expected = []
    for words in map(str.split, texts):
        inputs = [
            *map(embed_word, words),
            *[0 * embed_word("a")] * toxicity.WINDOW_SIZE,
        ]
        starts = range(
            0,
            max(len(words) - toxicity.WINDOW_SIZE + toxicity.WINDOW_STRIDE, 1),
            toxicity.WINDOW_STRIDE,
        )
        max_logit = max(
            reference_logit(
                network,
                inputs[start : start + toxicity.WINDOW_SIZE],
                len(words) - start,
            )
            for start in starts
        )
        expected.append((pytest.approx(1 / (1 + np.exp(-max_logit)), abs=1e-4),))
    assert (
        collect_sorted(
            score_toxicity(documents(spark, texts), replace(model, network=network)),
            "score",
        )
        == expected
    )


def test_trains_on_corpus_of_only_long_texts(spark):
    rng = Random(22)
    docs = documents(
        spark,
        [
            f"{generate_text(rng, 3000)} {text(rng, doc_id % 2 == 0)}"
            for doc_id in range(100)
        ],
    )
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 2 == 0)) for doc_id in range(80)], LABELS_SCHEMA
    )
    scored_df = score_toxicity(
        docs.filter("doc_id >= 80"), train_toxicity_model(docs, labels)
    )
    assert (
        collect_sorted(scored_df, "octet_length(text) > 20000", "score >= 0.3")
        == [(True, True), (True, False)] * 10
    )


def test_classifies_held_out_texts(spark, model):
    rng = Random(19)
    true_labels = [doc_id % 4 == 0 for doc_id in range(400)]
    scored_df = score_toxicity(
        documents(spark, [text(rng, is_toxic) for is_toxic in true_labels]), model
    )
    assert (
        np.mean(np.ravel(collect_sorted(scored_df, "score >= 0.3")) == true_labels)
        >= 0.98
    )


def test_detects_toxicity_anywhere_in_long_text(spark, model):
    clean_text = generate_text(Random(20), 150_000, "south")
    insult = "zugzugek blargby"
    texts = [
        clean_text,
        f"{insult} {clean_text}",
        f"{clean_text} {insult} {clean_text}",
        f"{clean_text} {insult}",
        insult,
    ]
    assert (
        collect_sorted(score_toxicity(documents(spark, texts), model), "score >= 0.3")
        == [(False,)] + [(True,)] * 4
    )


def test_texts_without_words_score_zero(spark, model):
    assert (
        collect_sorted(
            score_toxicity(documents(spark, [None, "", " ?!"]), model), "score"
        )
        == [(0.0,)] * 3
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(0, 0)], 0.0), ([(0, 1)], 1.0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs = documents(spark, ["a b", "c"])
    model = train_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert collect_sorted(score_toxicity(docs, model), "score") == [(score,)] * 2
