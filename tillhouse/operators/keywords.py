"""Keyword tokenization for search phrases that mix Chinese and Latin text.

A run of ASCII letters and digits becomes one lowercase keyword. Chinese is written without spaces, so it is segmented
using a lexicon, and out-of-vocabulary characters become single-character keywords. Everything else is a delimiter.

The *plain* tokenizer uses forward maximum matching. The *smart* tokenizer normalizes full-width characters to ASCII,
scores all possible segmentations, supports words with Latin parts, and keeps numbers intact and with their units.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import HAN_CHAR_RANGE
from tillhouse.functions.values import literal
from tillhouse.operators import cuts
from tillhouse.operators.dictionary import (
    MAX_BROADCAST_CHARS,
    MatchSelector,
    broadcast_scanner,
    build_selected_matches_sql,
    with_selected_matches,
)
from tillhouse.session import materialize

# A lexicon of up to this many words is inlined as one regular expression, which runs in the JVM without a shuffle.
MAX_INLINE_WORDS = 300

# The measure words and units that shoppers commonly put after a number.
COMMON_UNITS = """
    个 件 只 双 套 条 张 本 支 把 台 部 片 粒 块 对 层 人 盒 瓶 包 袋 箱 罐 桶 卷
    克 千克 斤 公斤 升 毫升 米 厘米 毫米 寸 英寸 码 瓦 匹 毫安 元 岁 天 个月 年 小时 分钟
""".split()

# A word's weight grows by this much when its count doubles. Integer weights keep sums and segmentation deterministic.
WEIGHT_PER_DOUBLING = 64

_KEYWORD_SCHEMA = "seq INT, keyword STRING"
_ASCII_CHARS = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH_CHARS = "".join(map(chr, range(0xFF01, 0xFF5F)))
_NORMALIZATION_TABLE = (_FULL_WIDTH_CHARS + _ASCII_CHARS, 2 * _ASCII_CHARS.lower())


def with_keywords(
    rows: DataFrame,
    text: str,
    lexicon_df: DataFrame,
    inline_limit: int = MAX_INLINE_WORDS,
) -> DataFrame:
    """Add a ``keywords`` array by segmenting ``text`` with forward maximum matching against the lexicon."""
    words_df = _filter_han_words(lexicon_df)
    if inline_sql := _build_inline_segmentation_sql(text, words_df, inline_limit):
        return rows.withColumn("keywords", F.expr(inline_sql))
    return with_selected_matches(rows, text, words_df, cuts.longest_first, "keywords")


def with_smart_keywords(
    rows: DataFrame,
    text: str,
    lexicon_df: DataFrame,
    units: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add a ``keywords`` array using the segmentation with the fewest unknown characters, then the fewest keywords.

    Words in ``units`` (default ``COMMON_UNITS``) are attached to the preceding number. Ties go to the most likely
    segmentation according to the word frequencies in ``counts``, as computed by ``count_unambiguous_words``.
    """
    return _segment_normalized_text(
        rows, text, _build_tagged_dictionary(lexicon_df, units, counts), cuts.best_cut
    )


def count_unambiguous_words(
    rows: DataFrame, text: str, lexicon_df: DataFrame, units: DataFrame | None = None
) -> DataFrame:
    """Return each ``word`` with the ``count`` of its unambiguous occurrences in ``text`` under the smart tokenizer.

    Ambiguous occurrences are excluded so that an arbitrary tie-break cannot reinforce itself.
    """
    segmented_df = _segment_normalized_text(
        rows,
        text,
        _build_tagged_dictionary(lexicon_df, units),
        cuts.undisputed_keywords,
    )
    return segmented_df.selectExpr("explode(keywords) AS word").groupBy("word").count()


def register_keyword_function(
    lexicon_df: DataFrame,
    name: str = "cut_keywords",
    smart: bool = False,
    units: DataFrame | None = None,
    counts: DataFrame | None = None,
    broadcast_limit: int = MAX_BROADCAST_CHARS,
) -> None:
    """Register a tokenizer as a SQL table function: ``SELECT seq, keyword FROM t, LATERAL cut_keywords(t.phrase)``.

    It behaves like ``with_keywords``, or ``with_smart_keywords`` if ``smart`` is set, and uses a snapshot of the
    lexicon, which may be of any size. For large tables, the scalar function ``cut_keywords_list(phrase)`` processes
    rows in batches and returns the keywords as an array.
    """
    spark = lexicon_df.sparkSession
    if smart:
        text_sql, words_df, selector = (
            _folded("phrase"),
            _build_tagged_dictionary(lexicon_df, units, counts),
            cuts.best_cut,
        )
    else:
        text_sql, words_df, selector = (
            "phrase",
            _filter_han_words(lexicon_df),
            cuts.longest_first,
        )
    inline_sql = (
        None
        if smart
        else _build_inline_segmentation_sql(text_sql, words_df, MAX_INLINE_WORDS)
    )
    keywords_sql = inline_sql or build_selected_matches_sql(
        text_sql, words_df, selector, f"{name}_chosen", broadcast_limit
    )
    create_function_sql = "CREATE OR REPLACE TEMPORARY FUNCTION"
    spark.sql(
        f"{create_function_sql} {name}_list(phrase STRING) RETURNS ARRAY<STRING> RETURN {keywords_sql}"
    )

    scanner = broadcast_scanner(words_df, broadcast_limit)
    translation_table = str.maketrans(*_NORMALIZATION_TABLE) if smart else {}

    # Prefer a Python UDTF: Spark joins each output row of a SQL table function back to its phrase, at a cost
    # proportional to the phrase length.
    class KeywordsUDTF:
        def eval(self, phrase: str | None) -> Iterator[tuple[int, str]]:
            normalized = (phrase or "").translate(translation_table)
            yield from enumerate(selector(normalized, scanner(normalized)), 1)

    if scanner:
        spark.udtf.register(name, F.udtf(KeywordsUDTF, returnType=_KEYWORD_SCHEMA))
    else:
        segment_sql = (
            f"SELECT {keywords_sql} AS keywords FROM (SELECT phrase AS phrase)"
        )
        explode_sql = f"SELECT pos + 1, col FROM ({segment_sql}) LATERAL VIEW posexplode(keywords) pieces"
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
        spark.sql(
            f"{create_function_sql} {name}(phrase STRING) RETURNS TABLE ({_KEYWORD_SCHEMA}) RETURN {explode_sql}"
        )


def _folded(text: str) -> str:
    """Return SQL that converts full-width characters in ``text`` to ASCII and lowercases ASCII letters."""
    return f"translate({text}, {', '.join(map(literal, _NORMALIZATION_TABLE))})"


def _segment_normalized_text(
    rows: DataFrame, text: str, words_df: DataFrame, selector: MatchSelector
) -> DataFrame:
    normalized_df = rows.withColumn("_folded", F.expr(_folded(text)))
    return with_selected_matches(
        normalized_df, "_folded", words_df, selector, "keywords"
    ).drop("_folded")


def _build_tagged_dictionary(
    lexicon_df: DataFrame, units: DataFrame | None, counts: DataFrame | None = None
) -> DataFrame:
    """Return one row per trimmed, normalized ``word``, with the ``tag`` that ``cuts.best_cut`` expects."""
    if units is None:
        units = lexicon_df.sparkSession.range(1).select(
            F.explode(F.lit(COMMON_UNITS)).alias("word")
        )
    entries_df = lexicon_df.selectExpr("word", "0 AS is_unit", "0L AS count").union(
        units.selectExpr("word", "1", "0L")
    )
    if counts is not None:
        entries_df = entries_df.union(counts.selectExpr("word", "NULL", "count"))
    tag_expr = F.expr(
        f"2 * int(round({WEIGHT_PER_DOUBLING} * log2(1 + sum(count)))) + max(is_unit) AS tag"
    )
    tagged_df = entries_df.groupBy(F.expr(f"{_folded('trim(word)')} AS word")).agg(
        tag_expr
    )
    return materialize(tagged_df).filter("word <> '' AND tag IS NOT NULL")


def _filter_han_words(lexicon_df: DataFrame) -> DataFrame:
    """Return the words that can affect plain segmentation: two or more characters, all Chinese."""
    return (
        lexicon_df.filter(rf"word RLIKE r'\A[{HAN_CHAR_RANGE}]{{2,}}\z'")
        .selectExpr("word", "0 AS tag")
        .distinct()
    )


def _build_inline_segmentation_sql(
    text: str, words_df: DataFrame, max_words: int
) -> str | None:
    """Return SQL for the plain segmentation of ``text``, or ``None`` if there are more than ``max_words`` words."""
    words = [row.word for row in words_df.take(max_words + 1)]
    if len(words) > max_words:
        return None
    pattern = "|".join(
        [*sorted(words, key=lambda word: (-len(word), word)), cuts.PLAIN_KEYWORD_REGEX]
    )
    return (
        f"transform(regexp_extract_all({text}, '{pattern}', 0), piece -> lower(piece))"
    )
