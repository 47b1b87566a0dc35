"""Dictionary matching: find all occurrences of dictionary words in texts and select among the matches."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize

MATCHES_TYPE = "array<struct<start: int, word: string>>"

# The (start, end, tag) of each match in a text, with 0-based offsets.
Spans = Iterable[tuple[int, int, int]]
Scanner = Callable[[str], Spans]
MatchSelector = Callable[[str, Spans], list[str]]

# Dictionaries of up to this many characters are broadcast; the automaton then takes at most about 100 MB.
MAX_BROADCAST_CHARS = 2_000_000

_SPAN_EXPR = "array(start - 1, start - 1 + length(word), tag)"


@dataclass(frozen=True)
class _Dictionary:
    """A version of a set of tagged words, identified by a fingerprint of its content."""

    words: DataFrame = field(compare=False)
    application: str
    characters: int
    lengths: str
    digest: int | None

    @classmethod
    def of(cls, words: DataFrame) -> "_Dictionary":
        lengths_expr = "concat_ws(', ', sort_array(collect_set(string(length(word)))))"
        summary = words.selectExpr(
            "coalesce(sum(length(word)), 0)",
            lengths_expr,
            "bit_xor(xxhash64(word, tag))",
        ).first()
        return cls(words, words.sparkSession.sparkContext.applicationId, *summary)

    def substrings(self, text_column: str) -> str:
        """Build SQL that generates ``start`` and ``word`` for every substring with the length of a dictionary word."""
        substrings_expr = f"""flatten(transform(letters, (letter, at) -> transform(
            filter(array({self.lengths}), length -> at + length <= size(letters)),
            length -> struct(at + 1 AS start, array_join(slice(letters, at + 1, length), '') AS word))))"""
        return f"inline(transform(array(split({text_column}, '')), letters -> {substrings_expr})[0])"


def with_matches(
    rows: DataFrame,
    text_column: str,
    words: DataFrame,
    broadcast_limit: int = MAX_BROADCAST_CHARS,
) -> DataFrame:
    """Add ``matches``: all occurrences in ``text_column`` of each ``word``, including nested and overlapping ones.

    ``start`` is a 1-based character offset, and the order of matches is unspecified. ``words`` must be distinct and
    non-empty. A dictionary too large to broadcast is joined to the texts' substrings instead.
    """
    dictionary = _Dictionary.of(words.selectExpr("word", "0 AS tag"))
    if dictionary.characters > broadcast_limit:
        return _with_joined_matches(
            rows, text_column, dictionary, "struct(start, word)"
        )
    scan = _build_scanner(dictionary)

    @F.pandas_udf(MATCHES_TYPE)
    def find_matches(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: [
                {"start": start + 1, "word": text[start:end]}
                for start, end, _ in scan(text or "")
            ]
        )

    return rows.withColumn("matches", find_matches(text_column))


def with_selected_matches(
    rows: DataFrame,
    text_column: str,
    words: DataFrame,
    selector: MatchSelector,
    output_column: str,
) -> DataFrame:
    """Add the array ``output_column`` by applying ``selector`` to each text and its dictionary matches.

    Each word must have an integer ``tag``. With a broadcast dictionary, matching and selection run in a single UDF,
    so the matches never leave the Python worker.
    """
    dictionary = _Dictionary.of(words)
    if dictionary.characters <= MAX_BROADCAST_CHARS:
        return rows.withColumn(
            output_column, _make_scan_udf(dictionary, selector)(text_column)
        )
    matched = _with_joined_matches(rows, text_column, dictionary, _SPAN_EXPR)
    return matched.withColumn(
        output_column, _make_selector_udf(selector)(text_column, "matches")
    ).drop("matches")


def build_selected_matches_sql(
    text_column: str,
    words: DataFrame,
    selector: MatchSelector,
    name: str,
    broadcast_limit: int = MAX_BROADCAST_CHARS,
) -> str:
    """Build the SQL expression equivalent to ``with_selected_matches``.

    Registers a UDF as ``name``, plus a temp view of the same name if the dictionary is too large to broadcast.
    """
    spark = words.sparkSession
    dictionary = _Dictionary.of(words)
    if dictionary.characters <= broadcast_limit:
        spark.udf.register(name, _make_scan_udf(dictionary, selector))
        return f"{name}({text_column})"
    spark.udf.register(name, _make_selector_udf(selector))
    materialize(words).createOrReplaceTempView(name)
    matches_query = f"SELECT collect_list({_SPAN_EXPR}) FROM {dictionary.substrings(text_column)} JOIN {name} USING (word)"
    return f"{name}({text_column}, coalesce(({matches_query}), array()))"


def broadcast_scanner(
    words: DataFrame, broadcast_limit: int = MAX_BROADCAST_CHARS
) -> Scanner | None:
    """Return an executor-side scanner for the tagged words, or ``None`` if the dictionary is too large to broadcast."""
    dictionary = _Dictionary.of(words)
    return (
        _build_scanner(dictionary) if dictionary.characters <= broadcast_limit else None
    )


def _with_joined_matches(
    rows: DataFrame, text_column: str, dictionary: _Dictionary, match_expr: str
) -> DataFrame:
    with_digest = rows.withColumn("_digest", F.expr(f"unhex(sha2({text_column}, 256))"))
    substrings = (
        with_digest.select("_digest", text_column)
        .distinct()
        .selectExpr("_digest", dictionary.substrings(text_column))
    )
    by_digest = substrings.join(dictionary.words, "word").groupBy("_digest")
    matches = by_digest.agg(F.expr(f"collect_list({match_expr}) AS found"))
    matched = lookup_join(with_digest, matches, ["_digest"], "left")
    return matched.select(*rows.columns, F.expr("coalesce(found, array()) AS matches"))


def _make_scan_udf(
    dictionary: _Dictionary, selector: MatchSelector
) -> Callable[[str], Column]:
    scan = _build_scanner(dictionary)

    @F.arrow_udf("array<string>")
    def scan_and_select(texts: pa.Array) -> pa.Array:
        return pa.array(
            [selector(text, scan(text)) for text in texts.fill_null("").to_pylist()],
            pa.list_(pa.string()),
        )

    return scan_and_select


def _make_selector_udf(selector: MatchSelector) -> Callable[[str, str], Column]:
    @F.arrow_udf("array<string>")
    def select_matches(texts: pa.Array, matches: pa.Array) -> pa.Array:
        return pa.array(
            map(selector, texts.fill_null("").to_pylist(), matches.to_pylist()),
            pa.list_(pa.string()),
        )

    return select_matches


@lru_cache(maxsize=4)
def _build_scanner(dictionary: _Dictionary) -> Scanner:
    """Return a single-pass Aho-Corasick scanner. The automaton is built and broadcast once per dictionary version."""
    automaton = ahocorasick.Automaton()
    interned_values = {}
    for word, tag in zip(
        *dictionary.words.select("word", "tag").toArrow().to_pydict().values()
    ):
        automaton.add_word(
            word, interned_values.setdefault((len(word), tag), (len(word), tag))
        )
    automaton.make_automaton()
    broadcast_automaton = dictionary.words.sparkSession.sparkContext.broadcast(
        automaton
    )

    def scan(text: str) -> Spans:
        matches = (
            broadcast_automaton.value.iter(text)
            if len(broadcast_automaton.value)
            else ()
        )
        return (
            (last_index + 1 - length, last_index + 1, tag)
            for last_index, (length, tag) in matches
        )

    return scan
