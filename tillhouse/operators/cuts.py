"""Executor-side segmentation of a text into keywords from its dictionary matches, in time linear in the text length."""

import re
import sys

from pyspark import cloudpickle

from tillhouse.functions.text import HAN_CHAR_RANGE
from tillhouse.operators.dictionary import Spans

PLAIN_KEYWORD_REGEX = f"[A-Za-z0-9]+|[{HAN_CHAR_RANGE}]"

# The Chinese numerals.
NUMERALS = "零一二两三四五六七八九十百千万亿"

# A token that ``best_cut`` never splits: one Chinese character, or an ASCII alphanumeric run with dots between digits.
_TOKEN_PATTERN = re.compile(
    rf"[a-z0-9]++(?:(?<=[0-9])\.(?=[0-9])[a-z0-9]++)*+|[{HAN_CHAR_RANGE}]"
)
_TOKEN_RUN_PATTERN = re.compile(f"(?:{_TOKEN_PATTERN.pattern})++")
_DIGITS_PATTERN = re.compile(r"[0-9.]*")
_PLAIN_KEYWORD_PATTERN = re.compile(PLAIN_KEYWORD_REGEX)


def longest_first(text: str, matches: Spans) -> list[str]:
    """Segment into lowercase keywords by forward maximum matching, falling back to an ASCII run or one character."""
    max_end_by_start = {}
    for start, end, _ in matches:
        max_end_by_start[start] = max(end, max_end_by_start.get(start, end))
    keywords, cursor = [], 0
    for token in _PLAIN_KEYWORD_PATTERN.finditer(text):
        if token.start() >= cursor:
            cursor = max_end_by_start.get(token.start(), token.end())
            keywords.append(text[token.start() : cursor].lower())
    return keywords


def best_cut(text: str, matches: Spans) -> list[str]:
    """Segment normalized text, preferring the fewest unknown characters, then fewest keywords, then highest weight.

    A match's tag is twice the word's weight, plus one if the word is a unit of measure. Remaining ties favour longer
    keywords towards the end, because Chinese phrases are head-final.
    """
    return [
        text[start:end]
        for start, end in _find_best_spans(text, _group_matches_by_end(matches), lean=1)
    ]


def undisputed_keywords(text: str, matches: Spans) -> list[str]:
    """Return the keywords of the best segmentation whose spans are unchanged when tie-breaking is reversed."""
    matches_by_end = _group_matches_by_end(matches)
    alternative_spans = set(_find_best_spans(text, matches_by_end, lean=-1))
    return [
        text[start:end]
        for start, end in _find_best_spans(text, matches_by_end, lean=1)
        if (start, end) in alternative_spans
    ]


def _group_matches_by_end(matches: Spans) -> dict[int, list[tuple[int, int]]]:
    matches_by_end = {}
    for start, end, tag in matches:
        matches_by_end.setdefault(end, []).append((start, tag))
    return matches_by_end


def _find_best_spans(
    text: str, matches_by_end: dict[int, list[tuple[int, int]]], lean: int
) -> list[tuple[int, int]]:
    spans = []
    for token_run in _TOKEN_RUN_PATTERN.finditer(text):
        # Dynamic programming state per end position: the cost of the best segmentation up to it, the start of its
        # last keyword, and the start of the lowest-cost number ending there.
        costs, backpointers, number_starts = {token_run.start(): (0, 0, 0)}, {}, {}
        for token in _TOKEN_PATTERN.finditer(text, *token_run.span()):
            token_start, end = token.span()
            if is_numeral := text[token_start] in NUMERALS:
                numeral_start = (
                    number_starts[token_start]
                    if token_start in number_starts
                    and text[token_start - 1] in NUMERALS
                    else token_start
                )
                number_starts[end] = min(
                    token_start,
                    numeral_start,
                    key=lambda start: (costs[start], lean * start),
                )
            elif text[token_start].isascii():
                number_starts |= dict.fromkeys(
                    range(
                        token_start + 1,
                        _DIGITS_PATTERN.match(text, token_start, end).end() + 1,
                    ),
                    token_start,
                )

            candidates = [
                (
                    (number_starts[end], 0, 0)
                    if is_numeral
                    else (token_start, int(not text[token_start].isascii()), 0)
                )
            ]
            for start, tag in matches_by_end.get(end, ()):
                if start in costs:
                    candidates.append((start, 0, tag // 2))
                if tag % 2 and start in number_starts:
                    candidates.append((number_starts[start], 0, tag // 2))
            costs[end], _, backpointers[end] = min(
                (
                    (
                        costs[start][0] + unknown_chars,
                        costs[start][1] + 1,
                        costs[start][2] - weight,
                    ),
                    lean * start,
                    start,
                )
                for start, unknown_chars, weight in candidates
            )

        reversed_spans, end = [], token_run.end()
        while end in backpointers:
            reversed_spans.append((backpointers[end], end))
            end = backpointers[end]
        spans += reversed(reversed_spans)
    return spans


# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
