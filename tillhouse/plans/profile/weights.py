"""Rule-based age model: each of six features has a manually set weight per age band, scaled by a feature factor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import AGE_BANDS, UNKNOWN

# Relative importance of each feature. The factors sum to 1.
FEATURE_FACTORS = {
    "device": "0.10",
    "search": "0.15",
    "time": "0.10",
    "price": "0.15",
    "category": "0.30",
    "brand": "0.20",
}

SCORE_TYPE = "decimal(5,3)"


def compute_band_scores(weights: DataFrame) -> DataFrame:
    """Build a ``scores`` map per ``feature`` and ``value``, from age band to factor times weight, rounded half up.

    Scores use decimal arithmetic throughout because their sums are compared with thresholds they can equal exactly.
    """
    factors_sql = ", ".join(
        f"'{feature}', {factor}BD" for feature, factor in FEATURE_FACTORS.items()
    )
    score_sql = f"CAST(round(map({factors_sql})[feature] * weight, 3) AS {SCORE_TYPE})"
    by_value = weights.filter(f"age_band IN {(*AGE_BANDS, UNKNOWN)}").groupBy(
        "feature", F.expr("feature_value AS value")
    )
    return by_value.agg(
        F.expr(
            f"map_from_entries(collect_set(struct(age_band, {score_sql}))) AS scores"
        )
    )


def with_score(
    df: DataFrame, scores: DataFrame, feature: str, value_col: str
) -> DataFrame:
    """Look up the scores for ``feature``, using ``value_col`` as the join key.

    Adds ``<feature>_score`` for the row's ``age_group`` and ``<feature>_scores`` for all six bands. The score
    defaults to zero when no weight is defined.
    """
    feature_scores = scores.filter(f"feature = '{feature}'").selectExpr(
        f"value AS {value_col}", "scores"
    )
    band_entries_sql = ", ".join(
        f"'{band}', coalesce(scores['{band}'], 0.000BD)" for band in AGE_BANDS
    )
    return df.join(feature_scores, value_col, "left").selectExpr(
        "* EXCEPT (scores)",
        f"coalesce(scores[age_group], 0.000BD) AS {feature}_score",
        f"map({band_entries_sql}) AS {feature}_scores",
    )
