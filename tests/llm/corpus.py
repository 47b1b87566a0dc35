"""Helpers for building small synthetic test corpora."""

from collections.abc import Iterable, Mapping
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Syllables of three synthetic languages.
SYLLABLES = {
    "north": "sk ö rn fj val lund by ek tor hav".split(),
    "south": "la mi ño ri ca to sa ue bo día".split(),
    "east": "ра ко ни ст ов да ли че му ск".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "\n\n",
    "x",
    "X",
    "12 34 ?!",
    "a b c\x1fd",
    "😀 😀 😀\0 É é",
    "a b\r\na b\n",
]


def generate_text(rng: Random, n_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(n_words)
    )


def replace_random_words(rng: Random, text: str, n_replacements: int) -> str:
    """Return ``text`` with up to ``n_replacements`` words replaced by random tokens."""
    words = text.split(" ")
    for _ in range(n_replacements):
        words[rng.randrange(len(words))] = f"w{rng.getrandbits(40)}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[Mapping], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``rows``, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), DOCUMENTS_SCHEMA)
    ).repartition(partitions)


def documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return table(
        spark,
        ({"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)),
        partitions,
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as tuples, sorted by ``doc_id``."""
    collected_rows = df.selectExpr("doc_id", *columns).collect()
    return [tuple(row[1:]) for row in sorted(collected_rows, key=lambda row: row[0])]
