"""Map search terms that match a leaf category name to their top-level category and interest group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.dim.products import build_category_paths
from tillhouse.sources.app_log import parse_search_views
from tillhouse.sources.inputs import Inputs

UNKNOWN_INTEREST = "unknown"


def build_term_dictionary(inputs: Inputs) -> DataFrame:
    """Build a lookup table from each known ``search_item`` to its ``b1_category`` and ``search_category``.

    Both source tables can contain duplicate names. Deduplication keeps the leaf category with the highest ID and
    the interest with the lowest ID.
    """
    leaf_categories = build_category_paths(
        inputs.lookup("base_category"), how="inner"
    ).filter("category3_name <> ''")
    terms = leaf_categories.groupBy(F.expr("category3_name AS search_item")).agg(
        F.expr("max_by(category1_name, category3_id) AS b1_category")
    )
    category_mappings = inputs.lookup("category_compare_dic").filter(
        "category_name <> ''"
    )
    interests = category_mappings.groupBy(F.expr("category_name AS b1_category")).agg(
        F.expr("min_by(search_category, id) AS search_category")
    )
    return terms.join(interests, "b1_category", "left")


def with_interest_categories(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``b1_category`` and ``search_category`` by exact match on ``search_item``."""
    return df.join(terms, "search_item", "left").fillna(
        {"search_category": UNKNOWN_INTEREST}
    )


def search_term_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search term with its search count, top-level category and interest group."""
    inputs = Inputs(spark, data_dir)
    search_counts = (
        parse_search_views(inputs.topic("topic_log"))
        .groupBy(F.expr("phrase AS search_item"))
        .agg(F.expr("count(*) AS searches"))
    )
    return with_interest_categories(
        search_counts, build_term_dictionary(inputs)
    ).select("search_item", "searches", "b1_category", "search_category")
