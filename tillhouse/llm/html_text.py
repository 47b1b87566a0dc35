"""Extract article text from web pages with two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass classifies each block independently: prose is long, has high stop word density and low link density, and
is not marked as boilerplate. Blocks that are too short to classify stay undecided, and the second pass labels them
from the nearest classified blocks.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import apply_arrow_udf
from tillhouse.llm.html_blocks import (
    ARTICLE,
    HINTED,
    UNMARKED,
    UNNAMED,
    Container,
    TextBlock,
    iter_candidate_parses,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his if in is it its not of on or she that the their they
    this to was we were which will with you
    als auch auf aus bei das dem den der des die ein eine er es für im ist mit nach nicht sich sie sind und von war wie
    wird zu
    au aux avec ce dans de du elle en est et il la le les ne nous par pas plus pour que qui se sont sur un une
    al como con del el las lo los más no para pero por su sus una y
    """.split())

_SENTENCE_MARK_PATTERN = re.compile("[.!?…。！？।؟]")
_SENTENCE_END_PATTERN = re.compile(rf"{_SENTENCE_MARK_PATTERN.pattern}\W*$")
_CJK_PATTERN = re.compile("[\u3040-\u9fff\uac00-\ud7af]")


class BlockLabel(Enum):
    GOOD = auto()
    BAD = auto()
    LIKELY = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters; densities are fractions of words or characters.

    If ``stop_words`` is empty, prose is detected by its length and by having sentence-ending punctuation every
    ``sentence_length`` characters on average.
    """

    short_length: int = 70
    long_length: int = 200
    likely_stop_density: float = 0.1
    good_stop_density: float = 0.2
    max_link_density: float = 0.5
    max_suspicion: float = HINTED
    sentence_length: int = 300
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: TextBlock, is_in_article: bool) -> BlockLabel:
        if not block.text or block.suspicion > self.max_suspicion:
            return BlockLabel.BAD
        is_sentence = bool(_SENTENCE_END_PATTERN.search(block.text[-4:]))
        if block.link_density > self.max_link_density:
            is_sentence_with_links = (
                is_sentence and block.tag == "p" and block.link_density < 1
            )
            return (
                BlockLabel.SHORT
                if is_in_article and (block.is_heading or is_sentence_with_links)
                else BlockLabel.BAD
            )
        if _weighted_length(block.text) < self.short_length:
            is_ui_label = (
                block.suspicion > self.max_suspicion / 2
                and block.tag == "div"
                and not is_sentence
            )
            return BlockLabel.BAD if is_ui_label else BlockLabel.SHORT
        density = self._stop_density(block.text)
        if (
            density >= self.good_stop_density
            and _weighted_length(block.text) >= self.long_length
        ):
            return (
                BlockLabel.LIKELY
                if block.suspicion > self.max_suspicion / 2 and not is_in_article
                else BlockLabel.GOOD
            )
        # Tables, code and other languages also lack stop words, so low density alone never rejects an article block.
        return (
            BlockLabel.LIKELY
            if density >= self.likely_stop_density or is_in_article
            else BlockLabel.BAD
        )

    def may_be_prose(self, block: TextBlock) -> bool:
        return (
            block.link_density <= self.max_link_density
            and block.suspicion <= self.max_suspicion
        )

    def for_page(self, blocks: Sequence[TextBlock]) -> "BlockRules":
        """Return these rules, or a copy without stop words if the list doesn't cover the page's main language."""
        fallback_rules = replace(self, stop_words=frozenset())
        texts = [
            block.text
            for block in blocks
            if self.may_be_prose(block) and fallback_rules._stop_density(block.text)
        ]
        covered_length = sum(
            len(text)
            for text in texts
            if self._stop_density(text) >= self.likely_stop_density
        )
        return self if 2 * covered_length >= sum(map(len, texts)) else fallback_rules

    def _stop_density(self, text: str) -> float:
        if not self.stop_words:
            return self.good_stop_density * (
                len(_SENTENCE_MARK_PATTERN.findall(text)) * self.sentence_length
                > len(text)
            )
        words = text.lower().split()
        return sum(map(self.stop_words.__contains__, words)) / len(words)


def _weighted_length(text: str) -> int:
    """Return the text length, counting each Chinese, Japanese or Korean character as three."""
    return (
        len(text) if text.isascii() else len(text) + 2 * len(_CJK_PATTERN.findall(text))
    )


def extract_articles(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with the article blocks extracted from ``html``, one per line, in page order.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed. Each row is parsed
    independently and without truncation. Null pages and pages without an article produce an empty string. Memory use
    per task is about 50 times the size of its longest page.
    """

    def extract_batch(html_array: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(page.as_py() or "", rules) for page in html_array],
            pa.string(),
        )

    return pages.withColumn(
        "text",
        apply_arrow_udf(
            extract_batch, "string", F.make_valid_utf8(F.col("html").cast("string"))
        ),
    )


def extract_article_text(page: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the article text from a single page.

    If the markup identifies the article, only its blocks are classified and its boundaries count as good neighbours.
    Otherwise the page boundaries count as bad neighbours. If several articles or containers have the same amount of
    prose, the first is selected as the main one.
    """
    return next(
        filter(
            None,
            (
                _extract_main_text(blocks, rules.for_page(blocks))
                for blocks in iter_candidate_parses(page)
            ),
        ),
        "",
    )


def _extract_main_text(blocks: list[TextBlock], rules: BlockRules) -> str:
    region = max(
        (block.region for block in blocks if rules.may_be_prose(block)),
        default=UNMARKED,
    )
    labelled = [
        (block, rules.label(block, bool(region)))
        for block in blocks
        if block.region >= region
    ]
    labelled = (
        _filter_to_main_article(labelled)
        if region == ARTICLE
        else _reject_outside_main_container(labelled, rules)
    )
    sentinel = TextBlock("", 0.0, UNNAMED, region, Container(), "") if region else None
    prev_good = _find_good_neighbours(labelled, sentinel)
    next_good = _find_good_neighbours(labelled[::-1], sentinel)[::-1]
    return "\n".join(
        block.text
        for (block, label), *neighbours in zip(labelled, prev_good, next_good)
        if _should_keep_block(block, label, *neighbours)
    )


def _filter_to_main_article(
    labelled: list[tuple[TextBlock, BlockLabel]],
) -> list[tuple[TextBlock, BlockLabel]]:
    """Drop blocks in secondary ``<article>`` elements, since teasers and reader comments also use that tag.

    The main article is the longest one with a title, or the longest overall if none has a title. Articles that match
    it in template and in whether they have a title are also kept, such as the posts on a blog's front page.
    """
    candidates = [
        block
        for block, label in labelled
        if label is not BlockLabel.BAD and block.container.article
    ]
    titled_articles = {
        block.container.article for block in candidates if block.tag == "h1"
    }
    article_lengths = Counter()
    for block in candidates:
        if block.container.article in titled_articles or not titled_articles:
            article_lengths[block.container.article] += len(block.text)
    main_article = max(article_lengths, key=article_lengths.get, default=None)
    retained_articles = {
        None,
        *(
            article
            for article in article_lengths
            if article.template == main_article.template
        ),
    }
    return [
        (block, label)
        for block, label in labelled
        if block.container.article in retained_articles
    ]


def _reject_outside_main_container(
    labelled: list[tuple[TextBlock, BlockLabel]], rules: BlockRules
) -> list[tuple[TextBlock, BlockLabel]]:
    """Label blocks outside an unmarked article as ``BAD``, since comments and notices also look like prose.

    The article spans the container with the most prose and any others with the same template. The container following
    the title gets extra weight.
    """
    candidates = [
        (i, block, label)
        for i, (block, label) in enumerate(labelled)
        if label is not BlockLabel.BAD
    ]
    title_index = next(
        (i for i, block, _ in candidates if block.tag == "h1"), len(labelled)
    )
    lead_container = next(
        (
            block.container
            for i, block, label in candidates
            if i > title_index and label is not BlockLabel.SHORT
        ),
        None,
    )
    prose_scores = Counter()
    for _, block, label in candidates:
        prose_scores[block.container] += (
            len(block.text)
            * (label is not BlockLabel.SHORT)
            * (4 if block.container is lead_container else 1)
        )
    if not prose_scores.total():
        return labelled

    main_container = max(prose_scores, key=prose_scores.get)
    matching_containers = [
        container
        for container in +prose_scores
        if container.template == main_container.template
    ]
    start = min(container.first for container in matching_containers)
    end = max(container.end for container in matching_containers)
    containers = [block.container for block, _ in labelled]
    article_indices = [
        i
        for i, container in enumerate(containers)
        if start <= container.first and container.end <= end
    ]
    labels = [
        (
            rules.label(block, block.container is main_container)
            if min(title_index, article_indices[0]) <= i <= article_indices[-1]
            else BlockLabel.BAD
        )
        for i, (block, _) in enumerate(labelled)
    ]
    if BlockLabel.GOOD not in labels:
        labels[
            max(
                article_indices,
                key=lambda i: (
                    labels[i] is BlockLabel.LIKELY,
                    len(labelled[i][0].text),
                ),
            )
        ] = BlockLabel.GOOD
    return [(block, label) for (block, _), label in zip(labelled, labels)]


def _find_good_neighbours(
    labelled: Sequence[tuple[TextBlock, BlockLabel]], sentinel: TextBlock | None
) -> list[TextBlock | None]:
    """For each block, return the nearest preceding ``GOOD`` block, or None if a ``BAD`` block is closer."""
    neighbours, nearest = [], sentinel
    for block, label in labelled:
        neighbours.append(nearest)
        if label in (BlockLabel.GOOD, BlockLabel.BAD):
            nearest = block if label is BlockLabel.GOOD else None
    return neighbours


def _should_keep_block(
    block: TextBlock,
    label: BlockLabel,
    prev_good: TextBlock | None,
    next_good: TextBlock | None,
) -> bool:
    """Return whether to keep a block, using its neighbours to resolve undecided labels.

    A ``LIKELY`` block, or any undecided block in a marked region, needs one good neighbour. Other ``SHORT`` blocks need
    two, unless they are a heading before a good neighbour or share a container with one.
    """
    if label in (BlockLabel.GOOD, BlockLabel.BAD):
        return label is BlockLabel.GOOD
    good_neighbours = [neighbour for neighbour in (prev_good, next_good) if neighbour]
    if label is BlockLabel.LIKELY or block.region:
        return bool(good_neighbours)
    return (
        len(good_neighbours) == 2
        or bool(block.is_heading and next_good)
        or any(neighbour.container is block.container for neighbour in good_neighbours)
    )
