"""The set of banned words, loaded from word lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import split_on_commas, strip_white_space
from tillhouse.operators.dedup import get_current_rows
from tillhouse.sources.changes import ChangeSelection
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.text_files import split_file_lines, read_lines
from tillhouse.streaming.warehouse import TableSpec

BANNED_WORDS = TableSpec("banned_words", "word string", key=("word",))

COMMENT_TEXTS = ChangeSelection("comment_info", ("id", "comment_txt"))


def parse_word_lists(lines: DataFrame) -> DataFrame:
    """Parse comma- or newline-separated lists into distinct words, with surrounding whitespace trimmed."""
    tokens = lines.selectExpr(r"explode(split(line, r'[,\r]')) AS piece")
    return (
        tokens.select(strip_white_space("piece").alias("word"))
        .filter("word <> ''")
        .distinct()
    )


def read_word_lists(inputs: Inputs) -> DataFrame:
    """Read the words from the ``.txt`` files under ``words/`` in the ``text_files`` table."""
    return parse_word_lists(
        split_file_lines(inputs.lookup("text_files"), "words/", ".txt")
    )


def load_word_set(spark: SparkSession, folder: str, output_dir: str) -> None:
    """Atomically replace the stored banned words with those in the ``.txt`` files under ``folder``.

    A running moderation job sees either the old set or the new one, and picks up the new one in its next batch.
    """
    table = BANNED_WORDS.open(spark, output_dir)
    table.replace(
        parse_word_lists(read_lines(spark, folder, "*.txt")), table.next_batch_id()
    )


def check_comment_tokens(comments: DataFrame, banned_words: DataFrame) -> DataFrame:
    """Return each distinct comma-separated comment token with its usage counts and whether it is banned."""
    per_comment = (
        comments.select("id", F.explode(split_on_commas("comment_txt")).alias("piece"))
        .groupBy("piece", "id")
        .count()
    )
    token_counts = per_comment.groupBy("piece").agg(
        F.expr("count(*) AS comment_count"), F.expr("sum(count) AS occurrences")
    )
    joined = token_counts.join(banned_words, F.expr("piece = word"), "left")
    return joined.selectExpr(
        "piece", "word IS NOT NULL AS is_banned", "comment_count", "occurrences"
    )


def banned_word_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the tokens of each comment's current version against the banned words."""
    inputs = Inputs(spark, data_dir)
    return check_comment_tokens(
        get_current_rows(COMMENT_TEXTS.read(inputs.topic("topic_db"), ["op"])),
        read_word_lists(inputs),
    )
