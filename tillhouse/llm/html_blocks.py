"""Parse HTML into text blocks, tolerating unclosed tags, unmatched end tags and truncated input."""

import html
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

# HTML tag categories: block-level, block containers, void (no content), raw text (no markup) and boilerplate.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset("article center div main section td".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer form label menu nav select svg template video".split()
)
_NON_WRAPPER_TAGS = ("aside", "dialog", "footer", "nav", "template")

# Keywords in class, id and role attributes. Boilerplate words commonly mark non-article content; ambiguous words can
# also refer to a topic, as in "share-price"; layout words only describe position or presentation.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "disqus footer gdpr masthead modal nav navbar navigation newsletter pagination popup promo replies sidebar signup "
    "sponsored subscribe toolbar topbar widget".split()
)
AMBIGUOUS_WORDS = frozenset(
    "advertising alert banner consent copyright dialog menu notice related reply share sharing social sponsor".split()
)
LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content form global icons inner item "
    "items left link links list main media page panel post posts primary reader right secondary section site slot "
    "stories text this thread tools top unit user wrap wrapper".split()
)
ARTICLE_NAME_PATTERN = re.compile(
    r"(article|entry|post|story)([-_]?(body|content|text))?"
)
MAIN_NAME_PATTERN = re.compile(r"main|(main[-_]?)?content")
# Matches the heading of a comments section.
COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ |readers?'? )?(comments?|replies|responses?)\W*\d*\W*", re.IGNORECASE
)

# Region levels: how strongly the markup indicates that an element contains the article.
UNMARKED, MAIN, ARTICLE = range(3)
# Boilerplate scores: how strongly an element's attributes indicate that it is boilerplate.
UNNAMED, HINTED, NAMED = 0.0, 0.5, 1.0

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>? | <\Z""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LAYOUT_NAME_PATTERN = re.compile(
    r"(?:^|[-_])(?:(?:has|no|with|tag|category)[-_]|(?:open|closed|enabled|free)$)"
)
_CAMEL_CASE_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z])")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+(\d{1,8})\d*")


@dataclass(eq=False)
class Container:
    """An element that encloses the blocks in the index range ``[first, end)``.

    Containers share a ``template`` id if they have the same path of tags and classes. ``article`` is the outermost
    enclosing ``<article>`` element, which may be the container itself.
    """

    template: int = 0
    first: int = 0
    end: int = sys.maxsize
    article: "Container | None" = None


class TextBlock(NamedTuple):
    """Text between block-level tags, with the innermost such ``tag``. ``text`` is empty if it was all boilerplate.

    ``suspicion`` is the attribute-based boilerplate score, averaged over the block's characters.
    """

    text: str
    link_density: float
    suspicion: float
    region: int
    container: Container
    tag: str

    @property
    def is_heading(self) -> bool:
        return self.tag[1:].isdigit()


class _Element(NamedTuple):
    container: Container
    tag: str = ""
    block: str = ""
    region: int = UNMARKED
    is_furniture: bool = False
    suspicion: float = UNNAMED
    is_link: bool = False
    number: int = 0


def iter_candidate_parses(page: str) -> Iterator[list[TextBlock]]:
    """Yield candidate lists of text blocks in page order, with character references decoded and whitespace collapsed.

    Some sites wrap the whole page in a form, or in an element named after its sidebar. If that hides the only article,
    the ancestors of its title are treated as plain layout. As a fallback for callers that still find no article, a
    second parse does the same for the ancestors of any title, or else for the outermost form containing a paragraph.
    """
    parser = initial_parser = _parse_page(page, wrappers=frozenset())
    content_blocks = [block for block in parser.blocks if block.suspicion <= HINTED]
    if initial_parser.around_title and not any(
        block.region == ARTICLE or block.tag == "h1" for block in content_blocks
    ):
        parser = _parse_page(page, initial_parser.around_title)
    yield parser.blocks
    if initial_parser.around_page:
        yield _parse_page(page, initial_parser.around_page).blocks


def _parse_page(page: str, wrappers: frozenset[int]) -> "_Reader":
    parser, position = _Reader(wrappers), 0
    while markup := _MARKUP_PATTERN.search(page, position):
        parser.add(page[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag in RAW_TEXT_TAGS:
            position = (
                position
                if attributes.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
            )
        elif tag:
            parser.open(tag, attributes)
    parser.add(page[position:])
    parser.end_block()
    return parser


class _Reader:
    """Parser state that tracks the stack of open elements and buffers the text of the current block.

    Elements are numbered in page order. Those in ``wrappers`` are never treated as boilerplate. ``around_title``
    records the ancestors of the first title in a marked article, and ``around_page`` records the elements that may
    wrap an unmarked article.
    """

    def __init__(self, wrappers: frozenset[int]) -> None:
        self.blocks = []
        self.around_title = self.around_page = frozenset()
        self._comments_heading = None
        self._wrappers = wrappers
        self._numbers = count(1)
        self._path = [_Element(Container())]
        self._open = Counter()
        self._templates = {}
        self._start_block()

    def _start_block(self) -> None:
        self._parts, self._linked, self._suspected, self._first = [], 0, 0.0, None
        self._saw_furniture = self._after_break = False

    def add(self, text: str) -> None:
        element = self._path[-1]
        if not text or text.isspace():
            self._parts.append(text)
        elif element.is_furniture:
            self._saw_furniture = True
        else:
            text = html.unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
            self._parts.append(text)
            if element.is_link or element.suspicion:
                length = len(" ".join(text.split()))
                self._linked += length * element.is_link
                self._suspected += length * element.suspicion
            self._first, self._after_break = self._first or element, False

    def end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text or self._saw_furniture:
            first_element = self._first or self._path[0]
            length = max(len(text), 1)
            densities = self._linked / length, self._suspected / length
            self.blocks.append(
                TextBlock(
                    text,
                    *densities,
                    first_element.region,
                    first_element.container,
                    first_element.block,
                )
            )
            if self.blocks[-1].is_heading and COMMENTS_HEADING_PATTERN.fullmatch(text):
                self._comments_heading = len(self.blocks) - 1
        self._start_block()

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br" and not self._after_break:
            self._parts.append(" ")
            self._after_break = True
        elif tag == "br":
            self.end_block()
        elif tag in BLOCK_TAGS:
            self.close("p")
        if (
            tag == "a"
            or tag in ("dd", "dt", "li", "td", "th")
            and self._path[-1].block == tag
        ):
            self.close(tag)
        if tag not in VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            self._path.append(self._child(tag, attributes))
            self._open[tag] += 1
            if tag in ("h1", "p") and not any(
                self._open[ancestor_tag] for ancestor_tag in _NON_WRAPPER_TAGS
            ):
                self._note_wrappers(tag)

    def _note_wrappers(self, tag: str) -> None:
        if tag == "p":
            if self._open["form"] and not self.around_page:
                self.around_page = frozenset(
                    element.number for element in self._path if element.tag == "form"
                )
        elif not self.around_title and self._path[-1].region != UNMARKED:
            self.around_title = frozenset(element.number for element in self._path)
        elif not self.around_page:
            self.around_page = frozenset(element.number for element in self._path)

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        target_depth = self._open[tag] - 1
        while 0 <= target_depth < self._open[tag]:
            closed = self._path.pop()
            self._open[closed.tag] -= 1
            if closed.tag in CONTAINER_TAGS:
                closed.container.end = len(self.blocks)

    def _child(self, tag: str, attributes: str) -> _Element:
        """Build a child of the current element from its tag, its attributes and the state it inherits."""
        parent = self._path[-1]
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        semantic_names = " ".join(
            attrs.get(name, "") for name in ("class", "role", "itemprop")
        )
        region, boilerplate_score, is_header = _classify_element(
            tag, semantic_names, attrs.get("id", "")
        )
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or (is_header and parent.region == UNMARKED)
            or "hidden" in attrs
            or "display:none" in attrs.get("style", "").lower().replace(" ", "")
        )
        if tag == "article" and self._open[tag] and self._comments_heading is not None:
            # After a comments heading, a nested article is a reader comment rather than a live blog entry.
            self.blocks[self._comments_heading] = self.blocks[
                self._comments_heading
            ]._replace(suspicion=NAMED)
            boilerplate_score = NAMED
        is_boilerplate = is_boilerplate or parent.is_furniture
        boilerplate_score = max(boilerplate_score, parent.suspicion)
        element_number = next(self._numbers)
        if element_number in self._wrappers or tag == "main" and "hidden" not in attrs:
            is_boilerplate, boilerplate_score = False, UNNAMED

        is_link = parent.is_link or (tag == "a" and "href" in attrs)
        container = parent.container
        if tag in CONTAINER_TAGS:
            template_key = (container.template, tag, attrs.get("class"))
            container = Container(
                self._templates.setdefault(template_key, len(self._templates) + 1),
                len(self.blocks),
            )
            container.article = parent.container.article or (
                container if tag == "article" else None
            )
        block_tag = tag if tag in BLOCK_TAGS else parent.block
        return _Element(
            container,
            tag,
            block_tag,
            max(region, parent.region),
            is_boilerplate,
            boilerplate_score,
            is_link,
            element_number,
        )


def _classify_element(
    tag: str, semantic_names: str, element_id: str
) -> tuple[int, float, bool]:
    """Return an element's region, boilerplate score and header flag, based on its tag, semantic names and id.

    The last non-layout word of a name determines its meaning: "social-links" is social, while "share-price" is a price.
    Ids are often heading slugs, so an id affects the score only if all its words are known, and is ignored on headings.
    """
    if tag in ("html", "body"):
        return UNMARKED, UNNAMED, False
    element_id = (
        "" if tag[1:].isdigit() else _CAMEL_CASE_PATTERN.sub("-", element_id).lower()
    )
    classes = _CAMEL_CASE_PATTERN.sub("-", semantic_names).lower().split()
    region = {"article": ARTICLE, "main": MAIN}.get(tag, UNMARKED)
    boilerplate_score = UNNAMED
    is_header = tag == "header"
    for name in filter(None, [*classes, element_id]):
        words = (
            []
            if _LAYOUT_NAME_PATTERN.search(name)
            else [w for w in re.findall("[a-z]+", name) if w not in LAYOUT_WORDS]
        )
        region = max(
            region,
            ARTICLE * bool(ARTICLE_NAME_PATTERN.fullmatch(name)),
            MAIN * bool(MAIN_NAME_PATTERN.fullmatch(name)),
        )
        is_header |= "header" in words and tag in BLOCK_TAGS
        is_keyword = [
            word in BOILERPLATE_WORDS or word in AMBIGUOUS_WORDS for word in words
        ]
        if any(is_keyword) and (name in classes or all(is_keyword)):
            boilerplate_score = max(
                boilerplate_score,
                (
                    NAMED
                    if is_keyword[-1] or not BOILERPLATE_WORDS.isdisjoint(words)
                    else HINTED
                ),
            )
    return region, boilerplate_score, is_header
