"""Product (SKU) dimension, denormalized with product family (SPU), brand and three category levels.

The small lookup tables are joined to each other first, so the product table needs only one join per hierarchy.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import new_scratch_folder
from tillhouse.sources.exports import read_json_messages, write_json_messages
from tillhouse.sources.inputs import Inputs


def build_category_paths(categories_df: DataFrame, how: str = "left") -> DataFrame:
    """Return each leaf category with its ancestors' ids and names. ``how="inner"`` drops leaves missing an ancestor."""

    def select_level(level: int) -> DataFrame:
        parent_cols = [f"parent_id AS category{level - 1}_id"] if level > 1 else []
        level_df = categories_df.filter(f"cat_level = {level}")
        return level_df.selectExpr(
            f"id AS category{level}_id", f"name AS category{level}_name", *parent_cols
        )

    return (
        select_level(3)
        .join(select_level(2), "category2_id", how)
        .join(select_level(1), "category1_id", how)
    )


def read_products_with_categories(inputs: Inputs) -> DataFrame:
    """Read all products with their categories. An unmatched id leaves the dependent columns null."""
    products_df = inputs.lookup("sku_info").withColumnsRenamed(
        {"id": "sku_id", "tm_id": "trademark_id"}
    )
    return products_df.join(
        build_category_paths(inputs.lookup("base_category")), "category3_id", "left"
    )


def read_products_with_brand(inputs: Inputs) -> DataFrame:
    """Read all products with their categories and brand."""
    brands_df = inputs.lookup("base_trademark").toDF("trademark_id", "trademark_name")
    return read_products_with_categories(inputs).join(brands_df, "trademark_id", "left")


def read_wide_products(inputs: Inputs) -> DataFrame:
    """Read all products with the ids and names of their SPU, brand and categories."""
    products_df = read_products_with_brand(inputs).join(
        inputs.lookup("spu_info").toDF("spu_id", "spu_name"), "spu_id", "left"
    )
    prefixes = ("sku", "spu", "trademark", "category3", "category2", "category1")
    return products_df.selectExpr(
        *[f"{prefix}_{suffix}" for prefix in prefixes for suffix in ("id", "name")]
    )


def dim_sku_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized product dimension."""
    return read_wide_products(Inputs(spark, data_dir))


def category_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every leaf category that has both ancestors, with the names of all three levels."""
    category_paths_df = build_category_paths(
        Inputs(spark, data_dir).lookup("base_category"), how="inner"
    )
    return category_paths_df.selectExpr(
        "category3_id AS id",
        *[f"category{level}_name AS b{level}name" for level in (3, 2, 1)],
    )


def sku_topic_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product table as JSON messages and read it back as a consumer would."""
    products_df = Inputs(spark, data_dir).lookup("sku_info")
    export_dir = new_scratch_folder(spark)
    write_json_messages(products_df, export_dir)
    return read_json_messages(spark, export_dir, products_df.schema)
