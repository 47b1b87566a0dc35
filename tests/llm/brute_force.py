"""Brute-force reference implementations of the exact corpus operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from fractions import Fraction
from html.parser import HTMLParser


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def runs(items: Sequence, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def find_similar_pairs(
    sets: Mapping[Hashable, set], threshold: Fraction
) -> Iterator[tuple]:
    """Yield each pair of keys, in mapping order, whose non-empty sets have Jaccard similarity >= ``threshold``."""
    inverted_index = defaultdict(list)
    for key, members in sets.items():
        for earlier_key, overlap in Counter(
            other for member in members for other in inverted_index[member]
        ).items():
            if (
                overlap * threshold.denominator
                >= (len(members) + len(sets[earlier_key]) - overlap)
                * threshold.numerator
            ):
                yield earlier_key, key
        for member in members:
            inverted_index[member].append(key)


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(runs(tokens, 3))
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(runs(tokens, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def without_similar_lines(
    texts: Mapping[int, str | None], threshold: Fraction
) -> dict[int, str | None]:
    lines = {
        doc_id: text.split("\n")
        for doc_id, text in sorted(texts.items())
        if text is not None
    }
    token_sets = {
        (doc_id, i): set(words(lowered(line)))
        for doc_id in lines
        for i, line in enumerate(lines[doc_id])
    }
    duplicate_keys = {
        later_key for _, later_key in find_similar_pairs(token_sets, threshold)
    }
    retained_lines = {
        key: [
            line for i, line in enumerate(doc_lines) if (key, i) not in duplicate_keys
        ]
        for key, doc_lines in lines.items()
    }
    return {
        doc_id: "\n".join(retained_lines[doc_id]) if doc_id in retained_lines else None
        for doc_id in texts
    }


def remove_repeated_substrings(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        remainder = bytes(byte for byte, flag in zip(data, removal_mask) if not flag)
        results.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], remainder)
        )
    return results


def find_pattern_matches(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(candidate: str) -> bool:
        doubled = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(candidate)))
        ]
        return sum(value - 9 if value > 9 else value for value in doubled) % 10 == 0

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda candidate: 13 <= len(extract_digits(candidate)) <= 19
            and passes_luhn(candidate),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    return [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def contamination(
    texts: Sequence[str | None],
    items: Sequence[tuple[int | None, str | None]],
    window: int = 13,
) -> list[tuple[int, int, list[int]]]:
    """Return the word count, matched word count and sorted ids of the matched benchmark items for each text."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        for ngram in runs(tokenize(text), min(len(tokenize(text)), window) or 1):
            ngram_index[ngram].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    results = []
    for tokens in map(tokenize, texts):
        hits = [
            (i, ngram)
            for length in lengths
            for i, ngram in enumerate(runs(tokens, length))
            if ngram in ngram_index
        ]
        covered_positions = {
            i + offset for i, ngram in hits for offset in range(len(ngram))
        }
        results.append(
            (
                len(tokens),
                len(covered_positions),
                sorted(
                    {item for _, ngram in hits for item in ngram_index[ngram]} - {None}
                ),
            )
        )
    return results


def near_duplicate_groups(
    texts: Mapping[int, str | None], shingle_size: int
) -> dict[int, tuple[int, int]]:
    """Map each id to its distinct shingle count and the smallest id in its connected component (Jaccard >= 0.8)."""
    tokens_by_id = {doc_id: words(lowered(text)) for doc_id, text in texts.items()}
    shingle_sets = {
        doc_id: set(runs(tokens, min(len(tokens), shingle_size) or 1))
        for doc_id, tokens in tokens_by_id.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in find_similar_pairs(shingle_sets, Fraction(4, 5)):
        if groups[left_id] is not groups[right_id]:
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return {
        doc_id: (len(shingle_sets[doc_id]), min(groups[doc_id])) for doc_id in texts
    }


def compute_mix_targets(
    sizes: Mapping[str | None, int], weights: Mapping[str | None, float]
) -> dict[str | None, float]:
    """Allocate 150% of all words by weight, capping each source at twice its size and redistributing the excess."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in uncapped
            if words_per_weight * weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: words_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped
    return capped


def compute_pq_codes(
    vectors: Sequence[Sequence[float]], n_subspaces: int = 16, n_centroids: int = 64
) -> tuple[list, list]:
    """Return codebooks after two k-means iterations seeded with the first vectors, and each vector's code and error."""
    subspace_dim = len(vectors[0]) // n_subspaces
    int_vectors = [[math.floor(256 * x) for x in vector] for vector in vectors]

    def find_nearest_centroid(
        point: list[int], codebook: list[list[int]]
    ) -> tuple[int, int]:
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid)), i)
            for i, centroid in enumerate(codebook)
        )

    codebooks, assignments = [], []
    for subspace in range(n_subspaces):
        points = [
            vector[subspace * subspace_dim : (subspace + 1) * subspace_dim]
            for vector in int_vectors
        ]
        codebook = points[:n_centroids]
        for _ in range(2):
            clusters = defaultdict(list)
            for point in points:
                clusters[find_nearest_centroid(point, codebook)[1]].append(point)
            for i, cluster_points in clusters.items():
                codebook[i] = [
                    sum(axis) // len(cluster_points) for axis in zip(*cluster_points)
                ]
        codebooks.append(codebook)
        assignments.append([find_nearest_centroid(point, codebook) for point in points])
    return codebooks, [
        (bytes(i for _, i in row), sum(error for error, _ in row))
        for row in zip(*assignments)
    ]


def count_phrases(texts: Sequence[str | None], max_words: int = 4) -> Counter:
    segments = [
        segment
        for text in texts
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text))
    ]
    return Counter(
        ngram
        for segment in segments
        for length in range(max_words)
        for ngram in runs(words(segment), length + 1)
    )


def score_collocations(texts: Sequence[str | None], min_count: int = 30) -> list[tuple]:
    """Return ``(phrase, a, l, r, n, score)`` for the collocations of one language, sorted by descending score."""
    counts, results = count_phrases(texts), []
    total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
    candidates = {
        phrase: count
        for phrase, count in counts.items()
        if len(phrase) > 1 and count >= min_count
    }
    for phrase, count in candidates.items():
        containing_phrases = [
            other
            for other in candidates
            if len(other) > len(phrase) and phrase in runs(other, len(phrase))
        ]
        if all(100 * counts[other] < 80 * count for other in containing_phrases):
            split_counts = [
                (counts[phrase[:split]], counts[phrase[split:]])
                for split in range(1, len(phrase))
            ]
            weakest_split = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            results.append(
                (
                    " ".join(phrase),
                    count,
                    *weakest_split,
                    total_words,
                    2_000_000 * count // sum(weakest_split),
                )
            )
    return sorted(results, key=lambda row: (-row[-1], -row[1], row[0].encode()))


class ArticleParser(HTMLParser):
    """Extract the headings and paragraphs of a page's ``<article>`` element into ``text``, one per line."""

    def __init__(self, page: str):
        super().__init__()
        self._blocks, self._is_inside = [""], False
        self.feed(page)
        self.text = "\n".join(
            " ".join(block.split()) for block in self._blocks if block.strip()
        )

    def handle_starttag(self, tag: str, attributes: list) -> None:
        self._is_inside |= tag == "article"
        if tag in ("h1", "p"):
            self._blocks.append("")
        elif tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag: str) -> None:
        self._is_inside &= tag != "article"

    def handle_data(self, data: str) -> None:
        self._blocks[-1] += data if self._is_inside else ""
