"""Audience segmentation: cluster buyers by their purchase distribution across top-level categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.dim.products import read_products_with_categories
from tillhouse.plans.dwd.order_lines import read_placed_lines
from tillhouse.session import materialize
from tillhouse.sources.inputs import Inputs


def compute_category_shares(purchases: DataFrame, categories: list[str]) -> DataFrame:
    """Return each buyer's ``line_count`` and ``point``, an array of order line shares for each of ``categories``."""
    counts_by_user = (
        purchases.groupBy("user_id", "category1_name").count().groupBy("user_id")
    )
    category_counts = counts_by_user.agg(
        F.expr("sum(count) AS line_count"),
        F.expr(
            "map_from_entries(collect_list(struct(category1_name, count))) AS lines"
        ),
    )
    return category_counts.withColumn(
        "categories", F.lit(categories).cast("array<string>")
    ).selectExpr(
        "user_id",
        "line_count",
        "transform(categories, name -> coalesce(lines[name], 0) / line_count) AS point",
    )


def segment(
    category_shares: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Assign each buyer a k-means ``segment`` and compute the Euclidean ``distance`` to that segment's centroid."""
    # Many buyers have identical feature vectors, so fit on the distinct points weighted by their counts.
    features = array_to_vector(F.col("point"))
    points = category_shares.groupBy("point").count().withColumn("features", features)
    if len(points.take(2)) < 2:
        return category_shares.selectExpr(
            "user_id", "line_count", "0 AS segment", "0D AS distance"
        )
    model = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        seed=seed,
        maxIter=100,
    ).fit(points)
    assignments = model.transform(category_shares.withColumn("features", features))
    centroids = assignments.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    distance_sql = "sqrt(aggregate(zip_with(point, mean, (a, b) -> pow(a - b, 2)), 0D, (total, square) -> total + square))"
    # Broadcast the centroids (one row per segment). A shuffle join would send all of a segment's buyers to one task.
    return assignments.join(F.broadcast(centroids), "segment").selectExpr(
        "user_id", "line_count", "segment", f"{distance_sql} AS distance"
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of eight segments based on the categories they purchase."""
    inputs = Inputs(spark, data_dir)
    top_categories = (
        inputs.lookup("base_category")
        .filter("cat_level = 1")
        .selectExpr("sort_array(collect_set(name))")
        .first()[0]
    )
    products = (
        read_products_with_categories(inputs)
        .filter("category1_name IS NOT NULL")
        .select("sku_id", "category1_name")
    )
    purchases = (
        read_placed_lines(inputs).filter("user_id <> ''").join(products, "sku_id")
    )
    return segment(materialize(compute_category_shares(purchases, top_categories)))
