from random import Random

import numpy as np
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text
from tillhouse.llm.decision_list import DecisionList, Threshold, learn_decision_list
from tillhouse.llm.quality import BASE_COUNTS, apply_quality_rules, learn_quality_rules


def test_counts_match_brute_force(spark):
    rng = Random(1)
    fragments = [
        "a",
        "b",
        "é#",
        "<long-word-of-many-bytes>",
        "<long-word-of-many-bites>",
        " ",
        " ",
        " ",
        "\n",
        "\r",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 300_000),
        *["".join(rng.choices(fragments, k=size)) for size in range(200)],
    ]
    result_df = apply_quality_rules(documents(spark, texts), DecisionList())
    assert collect_sorted(result_df, *BASE_COUNTS) == [
        brute_force.compute_quality_counts(text) for text in texts
    ]


def test_base_rules_at_boundary_values(spark):
    def build_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join([*map(str, range(n_distinct)), *["again"] * n_repeated])

    docs = documents(
        spark,
        [build_text(49, 0), build_text(50, 0), build_text(30, 30), build_text(30, 31)],
    )
    result_df = apply_quality_rules(docs, DecisionList())
    assert collect_sorted(result_df, "base_failed", "kept") == [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
    ]


def test_sequential_covering_learns_conjunctions_despite_label_noise():
    rng = np.random.default_rng(2)

    def generate_dataset() -> tuple[dict[str, np.ndarray], np.ndarray]:
        features = dict(zip("abcd", rng.random((4, 3000))))
        return features, (features["a"] > 0.7) & (features["b"] <= 0.4) | (
            features["c"] > 0.9
        )

    features, true_labels = generate_dataset()
    decision_list = learn_decision_list(
        features, true_labels ^ (rng.random(3000) < 0.03), np.ones(3000)
    )
    features, true_labels = generate_dataset()
    predictions = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in decision_list.rules
        ],
        axis=0,
    )
    assert (predictions == true_labels).mean() > 0.98
    assert len(decision_list.rules) <= 8


def test_threshold_ties_resolve_by_margin_then_feature_order():
    labels = np.arange(60) % 2 == 0
    features = {
        "narrow": 10.0 + labels,
        "wide": 1.0 + 8 * labels,
        "twin": 1.0 + 8 * labels,
    }
    assert learn_decision_list(features, labels, np.ones(60)).rules == (
        (Threshold("wide", True, 5.0),),
    )


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Threshold("x", True, 1), Threshold("x", False, 2)),
            (Threshold("x", True, 0),),
        )
    )
    result_df = spark.range(4).select(
        F.col("id").alias("doc_id"), rules.first_match({"x": F.col("id")}).alias("rule")
    )
    assert collect_sorted(result_df, "rule") == [
        (None,),
        ("x > 0",),
        ("x > 1 and x <= 2",),
        ("x > 0",),
    ]


def test_learned_rules_reject_unlabelled_low_quality_documents(spark):
    rng = Random(3)
    # The last two transforms deliberately corrupt the text.
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", "$$ ")]
    texts = [
        transforms[doc_id % 5](generate_text(rng, rng.randint(60, 200)))
        for doc_id in range(300)
    ]
    label_rows = [(doc_id, int(doc_id % 5 < 3)) for doc_id in range(150)] + [
        (200, None),
        (None, 0),
        (0, 1),
        (999, 0),
    ]
    docs = documents(spark, texts)
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    result_df = apply_quality_rules(
        docs, learn_quality_rules(docs, labels, sample_size=100)
    )
    assert collect_sorted(result_df, "kept") == [
        (doc_id % 5 < 3,) for doc_id in range(300)
    ]
    assert learn_quality_rules(docs, labels.filter("quality = 1")) == DecisionList()
