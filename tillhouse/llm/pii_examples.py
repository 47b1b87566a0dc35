"""Generate weakly labelled PII training examples from a corpus without span labels.

Corpus excerpts are labelled using the regex patterns. Synthetic entities and hard negatives are inserted into them, so
the model sees the PII kinds that no pattern detects in the context of real corpus text.
"""

import re
import string
from collections.abc import Iterator, Sequence
from itertools import cycle, islice, pairwise
from random import Random

from tillhouse.llm.pii_patterns import Span, find_pattern_spans

# Templates for common entity formats. Square brackets mark the entity and braces list alternatives. Wildcards:
# ~9 digit, ~x hex digit, ~X capital or digit, ~z any letter or digit, each with an optional count or range of counts;
# ~b number up to 255, ~y year, ~G given name, ~w corpus word, ~W capitalized corpus word, ~U uppercase corpus word.
PII_TEMPLATES = {
    "email": (
        "[~w{|.~w|.~9(2)|_~w|~9(1-4)}@{~w|mail~9.example|~w-~w}.{com|org|net|de|co.uk}]",
    ),
    "ip": ("[~b.~b.~b.~b]",),
    "card": ("[~9(15-16)]", "[~9(4) ~9(4) ~9(4) ~9(4)]", "[~9(4)-~9(4)-~9(4)-~9(4)]"),
    "phone": (
        "[{+~9 |}(~9(3)) ~9(3)-~9(4)]",
        "[+~9(2) ~9(2-3) ~9(3-4) ~9(4)]",
        "[~9(3){-~9(3)-|.~9(3).}~9(4)]",
        "{call|phone:|tel.|Tel:|mobile:|fax} [0~9(2-3) ~9(3-4){| }~9(4)]",
    ),
    "ssn": ("{|SSN |SSN: }[~9(3)-~9(2)-~9(4)]",),
    "secret": (
        "{password|passwd|secret|token|api_key}{=|: | = }[{~x(12-40)|~z(10-32)}]",
        '{password|secret|token|api_key}{=|: | = }"[{~x(16-40)|~z(16-40)}]"',
        "[AKIA~X(16)]",
    ),
    "name": (
        "{Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Mme|Señor|Señora} [{~W|~W|~W ~W|~G ~W|~W-~W}]",
        "{name is|Name:} [{~W ~W|~G ~W|~G}]",
        "{Dear|Hi|Hello} [~G{| ~W}]",
        "[~G {~W|~W|~G ~W|~W-~W}]",
    ),
    "address": (
        "[~9(1-4){|||A|B} ~W {|~W }{Street|Avenue|Road|Lane|Drive|Boulevard|St|Ave|Rd}]",
        "[~W{straße|weg|platz} ~9(1-3){|||a}]",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "{version |Version |v|}~9.~9(1-2){|.~9(1-2)}{|.}",
    "~y{|-~9(2)-~9(2)|-~y}",
    "~y ~y ~y{| ~y| ~y| ~y ~y}",
    "~9(2){.~9(2).|/~9(2)/}20~9(2)",
    "~9(1-7){|.| ~9(1-3)|.~9(2)| ~W| ~W ~W}",
    "~W ~W{| ~W| ~W ~W ~W}",
    "~W ~9(1-3){||a}",
    "{password|token|secret|call|name is|phone|Dear|Dr.|~W Street|road|~Wweg|~G}",
    "{Dear|Hi|Hello} ~W{| ~W}",
    "~U{|!!} ~U{|!!} ~U",
    "{is|Is|is is|name} ~W {~W|~w}",
)
PII_KINDS = tuple(PII_TEMPLATES)

_CHOICE_PATTERN = re.compile(r"\{([^}]*)\}")
_WILDCARD_PATTERN = re.compile(r"~(.)(?:\((\d+)(?:-(\d+))?\))?")
_ALPHABETS = {
    "9": string.digits,
    "x": "0123456789abcdef",
    "X": string.ascii_uppercase + "234567",
    "z": string.ascii_letters + string.digits,
}

# Common given names in English, German, French and Spanish that are not also ordinary words.
GIVEN_NAMES = """
    Alice Ana Andreas Andrew Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Christopher Claire Daniel David
    Elizabeth Emily Emma Francisco François George Hans Helen Isabel Isabelle Jacques James Jane Jean Jennifer Jessica
    John José Joseph Juan Julia Karen Klaus Laura Linda Lisa Luis Manuel Margaret Maria María Marie Mary Matthew Michael
    Michel Monika Nancy Nathalie Olivia Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sarah Sophie
    Stefan Steven Susan Thomas Ursula William Wolfgang
""".split()
# German street name suffixes.
STREET_SUFFIXES = ("straße", "strasse", "weg", "platz", "gasse", "allee")

# The model's entire vocabulary, grouped into classes: given names, years, titles, street types, greetings, and then
# one class for each remaining literal word in the templates.
_TEMPLATE_LITERALS = _WILDCARD_PATTERN.sub(
    " ",
    " ".join(
        template
        for templates in PII_TEMPLATES.values()
        for template in templates
        if "@" not in template
    ),
)
GAZETTEER_CLASSES = (
    GIVEN_NAMES,
    [str(year) for year in range(1900, 2100)],
    "Mr Mrs Ms Dr Prof Herr Frau Mme Señor Señora".split(),
    "Street Avenue Road Lane Drive Boulevard St Ave Rd".split(),
    "Dear Hi Hello".split(),
    *(
        [word]
        for word in sorted(set(re.findall(r"[^\W\d]{2,}", _TEMPLATE_LITERALS.lower())))
    ),
)

_LONG_CODE_PATTERN = re.compile(r"(?=[A-Za-z]{0,11}[0-9])[A-Za-z0-9]{12}")


def split_into_excerpts(text: str, length: int) -> list[str]:
    """Split a text into excerpts of ``length`` words, never splitting inside a pattern match."""
    matched_positions = {
        position
        for span in find_pattern_spans(text)
        for position in range(span.start, span.end)
    }
    ends = [
        match.end() for match in re.finditer(f"(?:[^ ]*+(?: |$)){{1,{length}}}", text)
    ]
    chunks = (
        text[start:end]
        for start, end in pairwise(
            [0, *[end for end in ends if end not in matched_positions]]
        )
    )
    return [
        " ".join(filter(_has_known_label, chunk.strip(" ").split(" ")))
        for chunk in chunks
        if chunk
    ]


def _has_known_label(word: str) -> bool:
    """Return False for long codes with digits that match no pattern: they may be PII, so are unsafe as negatives."""
    return (
        word.isalpha()
        or not _LONG_CODE_PATTERN.search(word)
        or bool(find_pattern_spans(word))
    )


def generate_labelled_examples(
    texts: Sequence[str], count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` texts with gold spans. If there are too few excerpts, they are reused with new insertions."""
    rng = Random(seed)
    vocabulary = sorted(
        {word.lower() for text in texts for word in text.split() if word.isalpha()}
        | {"word"}
    )
    for text in islice(cycle(texts or [""]), count):
        if spans := find_pattern_spans(text):
            yield text, spans
            continue
        words, spans = text.split(" "), []
        insert_index = rng.randrange(len(words) + 1)
        text = " ".join([*words[:insert_index], ""])
        for kind in rng.choices(
            [*PII_KINDS, "name", "address", *[None] * 5], k=rng.choice([0, 1, 1, 2])
        ):
            rendered = _fill_template(
                rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)),
                vocabulary,
                rng,
            )
            if kind:
                spans.append(
                    Span(
                        kind,
                        len(text) + rendered.index("["),
                        len(text) + rendered.index("]") - 1,
                    )
                )
            text += rendered.replace("[", "").replace("]", "") + rng.choice(
                [" ", " ", " ", ", ", ". ", "\n"]
            )
        yield text + " ".join(words[insert_index:]), spans


def _fill_template(template: str, vocabulary: Sequence[str], rng: Random) -> str:
    def expand_wildcard(wildcard: re.Match) -> str:
        code, min_count, max_count = wildcard.groups()
        if code in _ALPHABETS:
            return "".join(
                rng.choices(
                    _ALPHABETS[code],
                    k=rng.randint(
                        int(min_count or 1), int(max_count or min_count or 1)
                    ),
                )
            )
        word = rng.choice(vocabulary)
        replacements = {
            "w": word,
            "W": word.capitalize(),
            "U": word.upper(),
            "G": rng.choice(GIVEN_NAMES),
        }
        return replacements.get(code) or str(
            rng.randrange(256) if code == "b" else rng.randrange(1900, 2100)
        )

    return _WILDCARD_PATTERN.sub(
        expand_wildcard,
        _CHOICE_PATTERN.sub(lambda match: rng.choice(match[1].split("|")), template),
    )
