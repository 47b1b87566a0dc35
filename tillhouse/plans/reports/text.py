"""Free-text reports: word counts over files and nickname character validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import has_only_allowed_characters, is_blank
from tillhouse.operators.dedup import get_current_rows
from tillhouse.sources.changes import ChangeSelection
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.text_files import read_lines

NICKNAME_CHANGES = ChangeSelection("user_info", ("id", "nick_name"))


def count_words(spark: SparkSession, folder: str) -> DataFrame:
    """Count word occurrences in the text files under ``folder``, splitting on spaces and line breaks."""
    words = read_lines(spark, folder).selectExpr(
        "explode(split(replace(line, chr(13), ' '), ' ')) AS word"
    )
    return (
        words.filter(~is_blank("word"))
        .groupBy("word")
        .agg(F.expr("count(*) AS word_count"))
    )


def nickname_charset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's nickname and whether it contains only allowed characters."""
    users = get_current_rows(
        NICKNAME_CHANGES.read(Inputs(spark, data_dir).topic("topic_db"), ["op"])
    )
    return users.select(
        F.expr("id AS uid"),
        "nick_name",
        has_only_allowed_characters("nick_name").alias("is_clean"),
    )
