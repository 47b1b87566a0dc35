"""Finding benchmark passages in documents by winnowing (Schleimer, Wilkerson and Aiken, 2003). Built-in functions only.

Every run of k words is hashed, and of each window of consecutive hashes only the smallest is kept as a fingerprint.
Two texts that share a whole window pick the same fingerprint in it, so joining fingerprints misses no shared passage
while looking at a fraction of the positions. Each hit is then extended to the passages around it, word by word.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    DOC_KEY,
    ascii_lower,
    join_results,
    bind_once,
    checkpointed,
    join_texts,
    select_keyed_texts,
    bloom_prefilter,
)
from tillhouse.operators.joins import lookup_join, semi_join

# A word is a run of ASCII letters and digits and of any characters beyond ASCII. The separators are listed one by one,
# as Java matches such a list by table, three times as fast as ranges.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints that two texts are sure to share if they share ``guarantee`` consecutive words."""

    guarantee: int

    @property
    def gram(self) -> int:
        """Words per hash: long enough to be rare, short enough to leave a window worth winnowing."""
        return self.guarantee // 2 + 1

    def fingerprints(self, words: Column) -> Column:
        """``position``, from 1, and ``fingerprint`` of the leftmost smallest gram of each window."""

        def winnowed(grams: Column) -> Column:
            def picked(rank: Column) -> Column:
                index = rank.bitwiseAND(_POSITION_MASK).cast("int")
                return F.struct(
                    (index + 1).alias("position"), grams[index].alias("fingerprint")
                )

            ranks = F.transform(
                grams,
                lambda gram, index: gram.bitwiseAND(~_POSITION_MASK).bitwiseOR(index),
            )
            smallest = _sliding_reduce(ranks, self.guarantee - self.gram + 1, F.least)
            return F.transform(F.array_distinct(smallest), picked)

        grams = _sliding_reduce(
            F.transform(words, lambda word: F.xxhash64(word)), self.gram, F.xxhash64
        )
        return F.when(F.size(words) >= self.guarantee, bind_once(grams, winnowed))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Mark the words of each document that lie in a passage of a ``benchmark`` item (``item_id``, ``text``).

    A passage is any ``window`` consecutive words of an item, or all words of a shorter item. A-Z compare without case
    and ASCII punctuation separates words. Adds ``n_words``, ``n_hit`` (words inside any passage), ``item_ids`` (of the
    items found, sorted) and ``contaminated`` (hit words make up at least ``min_percent`` of the document).

    A null or wordless text has no words: such a document is clean and such an item matches nothing. Items may repeat
    or share an id and are listed once. An item with a null id marks words but is not listed.
    """
    passages = checkpointed(_extract_passages(benchmark, window))
    lengths = [
        row.length for row in passages.select("length").distinct().collect()
    ] or [window]
    texts = select_keyed_texts(docs)
    candidates = [
        _find_candidate_passages(texts, passages, served)
        for served in _group_passage_lengths(lengths, window)
    ]
    found = lookup_join(reduce(DataFrame.union, candidates), passages, ["passage"])

    spans = F.collect_set(F.struct("start", "length"))
    covered = F.transform(
        spans, lambda span: F.sequence(span.start, span.start + span.length - 1)
    )
    findings = found.groupBy(*DOC_KEY).agg(
        F.size(F.array_distinct(F.flatten(covered))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )

    def results(finding: Column) -> Column:
        n_hit = F.coalesce(finding.n_hit, F.lit(0))
        return F.struct(
            n_hit.alias("n_hit"),
            F.coalesce(finding.item_ids, F.array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )

    n_words = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")
    return join_results(
        docs.withColumn("n_words", n_words), checkpointed(findings), results
    )


def _words() -> Column:
    return F.regexp_extract_all(
        ascii_lower(F.col("text").cast("string")), F.lit(WORD_PATTERN), 0
    )


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine every ``width`` consecutive values, from two windows of half the width that may overlap."""
    if width == 1:
        return values

    def widened(halves: Column) -> Column:
        left, right = (
            F.slice(halves, first, F.size(halves) - width // 2)
            for first in (1, width // 2 + 1)
        )
        return F.zip_with(left, right, lambda one, other: combine(one, other))

    return bind_once(_sliding_reduce(values, width - width // 2, combine), widened)


def _extract_passages(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct ``passage`` as words joined by spaces, with its ``length`` and the ``item_ids`` holding it."""

    def cut(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1)))
        return F.when(
            F.size(words) > 0,
            F.transform(starts, lambda start: F.slice(words, start, window)),
        )

    words = benchmark.select(
        "item_id", F.explode(bind_once(_words(), cut)).alias("words")
    )
    distinct = words.groupBy(
        F.array_join("words", " ").alias("passage"), F.size("words").alias("length")
    )
    return distinct.agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))


def _group_passage_lengths(lengths: list[int], window: int) -> list[list[int]]:
    """Group passage lengths to share a winnowing, so that a few short items don't shorten the grams of all."""
    classes = {}
    for length in sorted(lengths):
        classes.setdefault(0 if length == window else length.bit_length(), []).append(
            length
        )
    return list(classes.values())


def _find_candidate_passages(
    texts: DataFrame, passages: DataFrame, lengths: list[int]
) -> DataFrame:
    """``start`` and ``passage`` of each run of a document's words, of one of ``lengths``, around a shared fingerprint.

    Extending on the document's side and then looking the words up keeps the work per hit constant, however many
    passages share the fingerprint.
    """
    winnowing = Winnowing(lengths[0])
    opening = F.slice(F.split("passage", " "), 1, winnowing.guarantee)
    wanted = passages.filter(F.col("length").isin(lengths)).select(
        F.inline(bind_once(opening, winnowing.fingerprints))
    )
    seen = texts.select(*DOC_KEY, F.inline(bind_once(_words(), winnowing.fingerprints)))
    hits = semi_join(
        bloom_prefilter(seen, wanted, "fingerprint"), wanted, "fingerprint"
    )

    earliest = F.greatest(
        F.col("position") - (winnowing.guarantee - winnowing.gram), F.lit(1)
    )
    starts = hits.withColumn("start", F.explode(F.sequence(earliest, "position")))
    by_document = checkpointed(
        starts.groupBy(*DOC_KEY).agg(F.collect_set("start").alias("starts"))
    )

    def runs(words: Column) -> Column:
        def from_start(start: Column) -> Column:
            joined = [
                F.array_join(F.slice(words, start, length), " ") for length in lengths
            ]
            return F.array(
                *[
                    F.struct(start.alias("start"), passage.alias("passage"))
                    for passage in joined
                ]
            )

        return F.flatten(F.transform("starts", from_start))

    return join_texts(by_document, texts).select(
        *DOC_KEY, F.inline(bind_once(_words(), runs))
    )
