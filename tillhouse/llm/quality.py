"""Document quality filtering with fixed base rules and a decision list learned from quality labels."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.decision_list import DecisionList, learn_decision_list
from tillhouse.llm.frames import apply_arrow_udf, temp_column_name, expand_struct
from tillhouse.llm.texts import (
    GOLDEN_GAMMA,
    Block,
    count_per_interval,
    mix64,
    map_blocks,
)
from tillhouse.llm.training import sample_labelled_documents

SYMBOLS = b"#*$%&|<>"
EXCLAMATIONS = b"!?"

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (*BASE_COUNTS, "n_lines", "n_capitals", "n_digits", "n_exclamations")

# Ratio features available to the learned rules, as (numerator, denominator) counts.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> DecisionList:
    """Learn rules that reject documents resembling those with ``quality`` 0 in ``labels``.

    Training uses the statistics of at most ``sample_size`` labelled documents. Null labels are ignored. The decision
    list is empty if there are no low-quality examples.
    """
    sample = sample_labelled_documents(docs, labels, "quality", sample_size).withColumn(
        "counts", _counts()
    )
    statistics = _compute_statistics(F.col("counts"))
    table = (
        sample.withColumns(statistics)
        .drop("text", "counts")
        .toArrow()
        .sort_by("doc_id")
    )
    is_bad = table["label"].to_numpy() == 0
    # Weight each example by the inverse sampling rate of its class, to account for unsampled labelled documents.
    weights = table["population"].to_numpy() / np.where(
        is_bad, is_bad.sum(), (~is_bad).sum()
    )
    return learn_decision_list(
        {name: table[name].to_numpy() for name in statistics}, is_bad, weights
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Evaluate each document independently. Words are split on ASCII whitespace; a null text has no words.

    Adds these counts: ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (characters in ``SYMBOLS``);
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line); and ``n_repeat_words`` (words in a repeated
    trigram). ``base_failed`` flags too few words or too many repeated words, ``rule`` names the first learned rule that
    rejects the document, and ``kept`` is true if neither applies. Long texts are not truncated, so a task needs about
    30 times the size of its longest text in memory.
    """
    temp_column = temp_column_name()
    counts = F.col(temp_column)
    failed = (counts.n_words < min_words) | (
        100 * counts.n_repeat_words > max_repeat_percent * counts.n_words
    )
    rule = rules.first_match(_compute_statistics(counts))
    decision_columns = [
        failed.alias("base_failed"),
        (~failed & rule.isNull()).alias("kept"),
        rule.alias("rule"),
    ]
    results = F.struct(
        *[counts[name].alias(name) for name in BASE_COUNTS], *decision_columns
    )
    return expand_struct(docs.withColumn(temp_column, _counts()), results).drop(
        temp_column
    )


def _counts() -> Column:
    return apply_arrow_udf(
        map_blocks(_count),
        ", ".join(f"{name} long" for name in COUNTS),
        F.col("text").cast("string"),
    )


def _compute_statistics(counts: Column) -> dict[str, Column]:
    ratios = {
        name: counts[num] / F.greatest(counts[denom], F.lit(1))
        for name, (num, denom) in RATIOS.items()
    }
    return ratios | {"n_words": counts.n_words.cast("double")}


def _count(block: Block) -> dict[str, np.ndarray]:
    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return block.counts(np.flatnonzero(mask))

    def count_characters(characters: bytes) -> np.ndarray:
        return count_bytes(
            np.logical_or.reduce([block.data == character for character in characters])
        )

    starts, ends = block.words()
    n_words = block.counts(starts)
    text_indices = np.repeat(np.arange(len(block)), n_words)
    word_bytes = np.diff(
        np.append(0, np.cumsum(ends - starts))[np.cumsum(n_words)], prepend=0
    )

    line_ends = block.line_ends()
    has_word = count_per_interval(starts, line_ends) > 0
    line_starts = np.append(0, line_ends[:-1] + 1)[has_word]
    line_ends = line_ends[has_word]
    line_hashes = block.hashes(line_starts, line_ends) + mix64(
        block.owners(line_ends).view(np.uint64)
    )
    first_occurrences = np.sort(np.unique(line_hashes, return_index=True)[1])
    return {
        "n_words": n_words,
        "word_chars": word_bytes - count_bytes(block.data & 0xC0 == 0x80),
        "n_symbols": count_characters(SYMBOLS),
        "n_dup_lines": block.counts(line_ends)
        - block.counts(line_ends[first_occurrences]),
        "n_repeat_words": block.counts(
            starts[_is_in_repeated_trigram(block.hashes(starts, ends), text_indices)]
        ),
        "n_lines": block.counts(line_ends),
        "n_capitals": count_bytes(block.within("A", "Z")),
        "n_digits": count_bytes(block.within("0", "9")),
        "n_exclamations": count_characters(EXCLAMATIONS),
    }


def _is_in_repeated_trigram(words: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return whether each hashed word is part of a trigram that occurs more than once in its text."""
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigrams = (
        ((words[:-2] + text_indices[:-2].view(np.uint64)) * GOLDEN_GAMMA + words[1:-1])
        * GOLDEN_GAMMA
        + words[2:]
    )[starts]
    order = np.argsort(trigrams)
    duplicates = np.flatnonzero(np.diff(trigrams[order]) == 0)
    repeat_starts = starts[order[np.append(duplicates, duplicates + 1)]]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
        repeat_starts + 2
    ] = True
    return is_repeated
