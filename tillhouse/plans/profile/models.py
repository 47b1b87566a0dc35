"""Predict age band and gender from behaviour, for users whose profile data is missing or unreliable.

Each user is represented as a bag of behaviour tokens such as ``brand:Acme``. The model is multinomial naive Bayes,
which trains in one pass and only sums integers, so training is deterministic regardless of partitioning.
"""

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.labels import AGE_BANDS, price_range, time_period
from tillhouse.functions.text import first_word
from tillhouse.functions.values import amount
from tillhouse.operators.union import union_all
from tillhouse.plans.dwd.cart import CART_CHANGES, cart_additions
from tillhouse.plans.profile.history import ShopHistory
from tillhouse.plans.profile.interests import build_term_dictionary
from tillhouse.session import materialize, new_scratch_folder
from tillhouse.sources.app_log import parse_log_records
from tillhouse.sources.inputs import Inputs

GENDERS = ("F", "M")

GOODS_SIGNALS = ("category", "brand", "searched")
AGE_SIGNALS = (*GOODS_SIGNALS, "os", "active", "price", "ordered", "spent")

# Number of hash buckets for tokens. This bounds the model size regardless of vocabulary size.
NUM_FEATURES = 1 << 14


def collect_behaviour_events(history: ShopHistory) -> DataFrame:
    """Union app events, order lines, cart additions and orders into one row per user action.

    ``history`` must include ``CART_CHANGES``.
    """
    log_records = parse_log_records(
        history.inputs.topic("topic_log"),
        ["uid", "os", "item", "item_type"],
        where="uid IS NOT NULL",
    )
    app_events = log_records.select(
        "uid",
        first_word("os").alias("os"),
        time_period("ts").alias("active"),
        F.expr("if(item_type = 'sku_id', item, NULL) AS sku_id"),
        F.expr("if(item_type = 'keyword', item, NULL) AS search_item"),
    )
    return union_all(
        app_events,
        history.lines.selectExpr("user_id AS uid", "sku_id"),
        cart_additions(CART_CHANGES.rows(history.changes, ["op"])).selectExpr(
            "user_id AS uid", "sku_id"
        ),
        history.orders.selectExpr(
            "user_id AS uid", "time_period AS ordered", "price_range AS spent"
        ),
    )


def build_behaviour_tokens(history: ShopHistory, signals: Sequence[str]) -> DataFrame:
    """Return one row per user and ``token`` for the given ``signals``, with a log-scaled frequency ``weight``."""
    products = history.products.withColumn("price", amount("price")).withColumn(
        "price", price_range("price")
    )
    product_features = products.selectExpr(
        "sku_id", "category1_name AS category", "trademark_name AS brand", "price"
    )
    terms = build_term_dictionary(history.inputs).selectExpr(
        "search_item", "b1_category AS searched"
    )
    events = collect_behaviour_events(history)
    enriched_counts = (
        events.groupBy(events.columns)
        .count()
        .join(product_features, "sku_id", "left")
        .join(terms, "search_item", "left")
    )
    return (
        enriched_counts.unpivot(["uid", "count"], list(signals), "signal", "value")
        .filter("value <> ''")
        .groupBy("uid", F.expr("signal || ':' || value AS token"))
        .agg(F.expr("int(log2(sum(count))) + 1 AS weight"))
    )


def build_training_table(users: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each ``uid`` and ``label`` with its ``tokens`` and a hash-based 75/25 train/test ``split``."""
    user_tokens = tokens.groupBy("uid").agg(
        F.expr("flatten(collect_list(array_repeat(token, weight))) AS tokens")
    )
    return users.join(user_tokens, "uid", "left").selectExpr(
        "uid",
        "if(label IS NULL, 'unlabelled', if(right(md5(uid), 1) <= '3', 'test', 'train')) AS split",
        "label",
        "coalesce(tokens, array()) AS tokens",
    )


def train(
    examples: DataFrame,
    classes: Sequence[str],
    model_dir: str,
    num_features: int = NUM_FEATURES,
) -> None:
    """Fit a model on the ``train`` split of the ``build_training_table`` output and save it to ``model_dir``."""
    train_df = examples.filter("split = 'train'").select("label", "tokens")
    vectorizer = HashingTF(
        numFeatures=num_features, inputCol="tokens", outputCol="features"
    )
    # Scale smoothing to total one pseudo-count per distinct token, so that unused hash buckets do not inflate it.
    vocab_size = train_df.selectExpr("explode(tokens)").distinct().count()
    classifier = NaiveBayes(smoothing=min(max(vocab_size, 1) / num_features, 1.0))
    # Add one empty example per class to smooth the priors and include classes missing from the training data.
    dummy_examples = train_df.sparkSession.range(1).select(
        F.explode(F.lit(list(classes))), F.array()
    )
    indexed_df = train_df.union(dummy_examples).withColumn(
        "label", F.array_position(F.lit(list(classes)), F.col("label")) - 1
    )
    classifier.fit(vectorizer.transform(indexed_df)).save(f"{model_dir}/classifier")
    vectorizer.save(f"{model_dir}/vectorizer")


def predict(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``probabilities`` array with one entry per class, using the model saved in ``model_dir``."""
    features = HashingTF.load(f"{model_dir}/vectorizer").transform(examples)
    predictions = NaiveBayesModel.load(f"{model_dir}/classifier").transform(features)
    return predictions.select(
        *examples.columns, vector_to_array(F.col("probability")).alias("probabilities")
    )


def _train_and_predict(
    inputs: Inputs,
    label_sql: str,
    classes: Sequence[str],
    signals: Sequence[str],
    model_dir: str | None,
) -> DataFrame:
    history = ShopHistory(inputs, CART_CHANGES)
    users = history.users.selectExpr("uid", f"{label_sql} AS label")
    examples = materialize(
        build_training_table(users, build_behaviour_tokens(history, signals))
    )
    output_dir = model_dir or new_scratch_folder(inputs.spark)
    train(examples, classes, output_dir)
    return predict(examples, output_dir)


def age_band_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each user's age band from device, search, product, time and price features. Trains on adults only."""
    predictions = _train_and_predict(
        Inputs(spark, data_dir),
        "if(age >= 18, age_group, NULL)",
        AGE_BANDS,
        AGE_SIGNALS,
        model_dir,
    )
    argmax_sql = "int(array_position(probabilities, array_max(probabilities)))"
    return predictions.selectExpr(
        "uid",
        "split",
        "label",
        f"element_at(array{AGE_BANDS}, {argmax_sql}) AS predicted",
    )


def gender_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each user's gender from product views, cart additions, purchases and searches."""
    predictions = _train_and_predict(
        Inputs(spark, data_dir),
        f"if(gender IN {GENDERS}, gender, NULL)",
        GENDERS,
        GOODS_SIGNALS,
        model_dir,
    )
    return predictions.selectExpr(
        "uid",
        "split",
        "label",
        "if(probabilities[0] >= 0.5, 'F', 'M') AS predicted",
        "probabilities[0] AS p_female",
    )
