"""String validation and transformation expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

HAN_CHAR_RANGE = "一-龥"
WHITE_SPACE = r"\p{IsWhite_Space}"

# Punctuation allowed in display names, in addition to ASCII letters, digits and Chinese characters.
ALLOWED_PUNCTUATION = '[]-_+{}:<>`?!~@#$%^&*()"：“—·、，。；‘【】！￥…（）'


def has_only_allowed_characters(text: str) -> Column:
    """Check whether the text is non-empty and contains only allowed characters. Null stays null."""
    escaped_punctuation = "".join(f"\\{char}" for char in ALLOWED_PUNCTUATION)
    return F.rlike(
        text, F.lit(rf"\A[A-Za-z0-9{HAN_CHAR_RANGE}{escaped_punctuation}]++\z")
    )


def strip_white_space(text: str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def is_blank(text: str) -> Column:
    """Check whether the text is empty or contains only Unicode whitespace."""
    return F.rlike(text, F.lit(rf"\A{WHITE_SPACE}*+\z"))


def split_on_commas(text: str) -> Column:
    """Split on ASCII commas and drop empty tokens. Tokens keep their order and are not trimmed."""
    return F.array_remove(F.split(text, ","), "")


def first_word(text: str) -> Column:
    """Return the text before the first space, such as an operating system name without its version."""
    return F.substring_index(text, " ", 1)


def hash_bucket(key: str, num_buckets: int, overrides: Mapping[str, str]) -> Column:
    """Return a deterministic four-digit bucket derived from the last three hex digits of the key's MD5 hash.

    ``overrides`` maps hot keys, matched case-insensitively, to dedicated buckets.
    """
    default_bucket = F.expr(
        f"lpad(string(pmod(int(conv(right(md5({key}), 3), 16, 10)), {num_buckets})), 4, '0')"
    )
    override_buckets = [
        F.when(F.lower(key) == hot_key.lower(), bucket)
        for hot_key, bucket in overrides.items()
    ]
    return F.coalesce(*override_buckets, default_bucket)
