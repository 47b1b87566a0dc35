"""Keyword segmentation of search phrases, and keyword counts per one-second window."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import SECOND
from tillhouse.operators.keywords import (
    register_keyword_function,
    with_keywords,
    count_unambiguous_words,
)
from tillhouse.plans.dwd.traffic import (
    PageViewSource,
    raw_page_views,
    stored_page_views,
)
from tillhouse.plans.dws.windows import WindowTable
from tillhouse.session import materialize
from tillhouse.sources.app_log import SEARCH_PREFILTER, parse_search_views
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.text_files import split_file_lines
from tillhouse.streaming.warehouse import Warehouse

KEYWORDS = WindowTable(
    "dws_keyword", SECOND, dimensions=("keyword",), counts=("keyword_count",)
)


def read_lexicon(inputs: Inputs) -> DataFrame:
    """Read the segmentation lexicon, one word per line, from the files under ``lexicon/``."""
    return split_file_lines(inputs.lookup("text_files"), "lexicon/").toDF("word")


def search_phrases(inputs: Inputs) -> DataFrame:
    """Return the distinct search phrases in the app log as a ``phrase`` column."""
    return parse_search_views(inputs.topic("topic_log")).select("phrase").distinct()


def start_keyword_windows(
    warehouse: Warehouse, source: PageViewSource = stored_page_views
) -> StreamingQuery:
    """Maintain windowed keyword counts from the result page views that follow the search page."""
    windows = warehouse.table(KEYWORDS.spec)
    views = source(
        warehouse,
        ["last_page_id", "item_type", "item"],
        {**SEARCH_PREFILTER, "last_page_id": ["search"]},
    )
    searches = views.filter("item IS NOT NULL").select("ts", "item")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        keywords = with_keywords(
            batch, "item", read_lexicon(warehouse.inputs)
        ).selectExpr("ts", "explode(keywords) AS keyword")
        windows.merge(
            KEYWORDS.contributions(keywords, "ts", keyword_count="1L"),
            batch_id,
            KEYWORDS.add_up,
        )

    return warehouse.start_batches(KEYWORDS.name, searches, process_batch)


start_keyword_windows_from_log = partial(start_keyword_windows, source=raw_page_views)


def _explode_keywords(phrases: DataFrame, function_name: str) -> DataFrame:
    subquery = (
        f"SELECT phrase, {function_name}_list(phrase) AS keywords FROM {{phrases}}"
    )
    query = f"SELECT phrase, pos + 1 AS seq, col AS keyword FROM ({subquery}) LATERAL VIEW posexplode(keywords) pieces"
    return phrases.sparkSession.sql(query, phrases=phrases)


def dws_keyword_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search count per keyword and one-second window."""
    return (
        Warehouse.scratch(spark, data_dir)
        .run(start_keyword_windows_from_log)
        .read(KEYWORDS.spec)
        .drop("edt")
    )


def keyword_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each search phrase into keywords, numbered from left to right."""
    inputs = Inputs(spark, data_dir)
    register_keyword_function(read_lexicon(inputs))
    return _explode_keywords(search_phrases(inputs), "cut_keywords")


def keyword_smart_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment search phrases with the general lexicon, resolving ambiguous splits and joining numbers to their units.

    Phrases come from the app log and the ``search_phrases`` table, and the shop's own lexicon is also used. Word
    frequencies are computed from the same phrases after deduplication, so that one popular search doesn't skew them.
    """
    inputs = Inputs(spark, data_dir)
    extra_phrases = inputs.lookup("search_phrases").select("phrase")
    general_lexicon = inputs.lookup("general_lexicon")
    phrases = materialize(
        search_phrases(inputs).union(extra_phrases).dropna().distinct()
    )
    lexicon = general_lexicon.select("word").union(read_lexicon(inputs))
    units = general_lexicon.filter("kind = 'unit'")
    word_counts = materialize(
        count_unambiguous_words(phrases, "phrase", lexicon, units)
    )
    register_keyword_function(
        lexicon, "cut_smart_keywords", smart=True, units=units, counts=word_counts
    )
    return _explode_keywords(phrases, "cut_smart_keywords")
