"""Letting sets that share a prefix token meet, without pairing everything in a crowd. No similar pair is lost.

An *entry* is one ``token`` of a set's prefix. It has the set's ``size``, its ``rest`` (the size less the tokens that
were passed over) and ``asks``: whether the set looks for partners there, or is only there to be found. Sets must be
distinct. Entries meet in *cells*, which three steps keep small:

1. A cell is a token and a class of sizes. A pair meets in the class of its smaller set, which is the cell's *host*.
2. Similar sets share not just their first common token near their beginnings, but the first few (Wang, Li and Feng,
   2012). A crowded cell is split by the next common token, again and again while that spares enough pairs.
3. A cell that stays large is cut into tiles, each of bounded work, which go to different tasks.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import checkpointed, frees_its_scratch, bloom_prefilter
from tillhouse.operators.union import union_all

# A cell is named by at most this many common tokens.
MAX_DEPTH = 4
# Size classes are an eighth wide on the natural logarithmic scale, about 13%.
SIZE_CLASSES_PER_LOG = 8
# Writing and shuffling an entry costs about as much as testing this many pairs.
PAIRS_PER_ENTRY = 64
# Sets that share many tokens meet in many parts of a split, so it stands only if it divides the pairs by this much.
MIN_GAIN = 2
# A tile holds about this many askers and this many entries that they meet.
TILE_SIDE = 4096

_PLACEMENT_COLUMNS = ["cell", "is_host", "tile_rows", "tile_columns"]


def prefix_lengths(sizes: np.ndarray, similarity: Fraction) -> np.ndarray:
    """How many tokens a set's ``prefix`` must hold: all that a similar set may lack, and ``MAX_DEPTH`` more."""
    p, q = similarity.as_integer_ratio()
    return np.minimum(sizes, sizes * (q - p) // q + MAX_DEPTH)


def explode_prefix_entries(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """A row with ``token`` and ``rest`` for each token that can be the first which a set shares with a similar one."""
    p, q = similarity.as_integer_ratio()
    tokens = f"posexplode(slice(prefix, 1, int(size * {q - p}L div {q}) + 1)) AS (passed, token)"
    return sets.selectExpr("*", tokens).selectExpr(
        "* EXCEPT (prefix, passed)", "size - passed AS rest"
    )


def may_match(total, rest, distance, similarity: Fraction):
    """The positional and parity filters, for arrays or columns.

    ``total`` is the sum of two sets' sizes, ``rest`` the smaller of their rests, and ``distance`` the differing bits of
    their parity maps, which is at most the number of tokens that only one holds.
    """
    p, q = similarity.as_integer_ratio()
    return (rest * (p + q) >= total * p) & (distance * (p + q) <= total * (q - p))


@frees_its_scratch
def gather(
    entries: DataFrame, sets: DataFrame, name: Sequence[str], similarity: Fraction
) -> DataFrame:
    """The entries in their final cells, for ``meetings``. ``sets`` has the ``prefix`` of each ``name``."""
    p, q = similarity.as_integer_ratio()
    least_overlap = -(-p // max(q - p, 1))
    entries = checkpointed(entries)
    members = _explode_size_classes(
        bloom_prefilter(entries, entries.filter("asks"), "token"), similarity
    )
    cells = checkpointed(_find_active_cells(members, similarity))
    placed = []
    for depth in range(1, min(MAX_DEPTH, least_overlap)):
        crowded = cells.filter(f"pairs > {PAIRS_PER_ENTRY} * next_tokens")
        if crowded.isEmpty():
            break
        with_prefixes = _get_cell_members(crowded, members).join(
            sets.select(*name, "prefix"), list(name)
        )
        parts = checkpointed(
            _split_by_next_token(with_prefixes, depth, similarity).select(
                members.columns
            )
        )
        part_cells = checkpointed(_find_active_cells(parts, similarity))
        left = part_cells.groupBy(F.col("parent").alias("cell")).agg(
            F.sum("pairs").alias("pairs_left")
        )
        split = crowded.join(left, "cell", "left").filter(
            f"coalesce(pairs_left, 0) * {MIN_GAIN} <= pairs"
        )
        placed.append(
            _get_cell_members(
                cells.join(split.select("cell"), "cell", "left_anti"), members
            )
        )
        members = parts
        cells = checkpointed(
            part_cells.join(split.selectExpr("cell AS parent"), "parent", "left_semi")
        )
    final = union_all(*placed, _get_cell_members(cells, members)).filter(
        f"rest >= {_min_overlap_sql(similarity)}"
    )
    return final.select(*entries.drop("token").columns, *_PLACEMENT_COLUMNS)


def meetings(gathered: DataFrame, name: Sequence[str]) -> DataFrame:
    """Each entry that asks, with each ``other`` entry of its cell as a struct, unless neither is a host there."""
    carried = gathered.drop(*_PLACEMENT_COLUMNS).columns
    own = f"xxhash64({', '.join(name)})"
    askers = gathered.filter("asks").selectExpr(
        *carried,
        "cell",
        "explode(if(is_host, array(true, false), array(true))) AS meets_host",
        f"pmod({own}, tile_rows) AS tile_row",
        "explode(sequence(0, tile_columns - 1)) AS tile_column",
    )
    others = gathered.selectExpr(
        f"struct({', '.join(carried)}) AS other",
        "cell",
        "is_host AS meets_host",
        "explode(sequence(0, tile_rows - 1)) AS tile_row",
        f"pmod({own}, tile_columns) AS tile_column",
    )
    # Broadcasting either side would leave all pairs to the few tasks that read the other.
    met = askers.join(
        others.hint("merge"), ["cell", "meets_host", "tile_row", "tile_column"]
    )
    return met.select(*carried, "other")


def _min_match_size_sql(similarity: Fraction) -> str:
    """SQL for the length filter: the smallest size that a similar set can have, and so the least that it shares."""
    p, q = similarity.as_integer_ratio()
    return f"((size * {p}L + {q - 1}) div {q})"


def _min_overlap_sql(similarity: Fraction) -> str:
    """SQL for the fewest tokens that a set shares with a similar one of its cell."""
    p, q = similarity.as_integer_ratio()
    return f"(((size + greatest(least_size, {_min_match_size_sql(similarity)})) * {p}L + {p + q - 1}) div {p + q})"


def _explode_size_classes(entries: DataFrame, similarity: Fraction) -> DataFrame:
    """Each entry in every class, up to its own, that holds a size which its ``rest`` is enough for."""
    p, q = similarity.as_integer_ratio()
    sizes = (
        _min_match_size_sql(similarity),
        f"least(size, rest * {p + q}L div {p} - size)",
        "size",
    )
    lowest, highest, own = (
        f"int({SIZE_CLASSES_PER_LOG} * ln({size}))" for size in sizes
    )
    return entries.selectExpr(
        "*", f"explode(sequence({lowest}, {highest})) AS class"
    ).selectExpr(
        "* EXCEPT (token, class)",
        "0L AS parent",
        "xxhash64(token, class) AS cell",
        f"class = {own} AS is_host",
    )


def _find_active_cells(members: DataFrame, similarity: Fraction) -> DataFrame:
    """The cells in which anything meets, with their ``pairs`` and a bound on the entries that a split would make."""
    of_hosts = "double(count_if(asks AND is_host)) * (count(*) - 1)"
    of_guests = "double(count_if(asks AND NOT is_host)) * count_if(is_host)"
    cells = members.groupBy("parent", "cell").agg(
        F.expr(f"{of_hosts} + {of_guests} AS pairs"),
        F.expr(f"sum(rest - {_min_match_size_sql(similarity)} + 1) AS next_tokens"),
        F.expr("min(size) AS least_size"),
        F.expr(f"ceil(count_if(asks) / {TILE_SIDE}) AS tile_rows"),
        F.expr(f"ceil(count(*) / {TILE_SIDE}) AS tile_columns"),
    )
    return cells.filter("pairs > 0")


def _get_cell_members(cells: DataFrame, members: DataFrame) -> DataFrame:
    return members.join(
        cells.select("cell", "least_size", "tile_rows", "tile_columns"), "cell"
    )


def _split_by_next_token(
    members: DataFrame, depth: int, similarity: Fraction
) -> DataFrame:
    """Entries that share ``depth`` tokens with their cell, in a part of it for each token that can be the next."""
    reach = f"greatest(rest - {_min_overlap_sql(similarity)} + 1, 0)"
    following = f"posexplode(slice(prefix, int(size - rest) + {depth + 1}, int({reach}))) AS (passed, token)"
    moved = {
        "parent": F.col("cell"),
        "cell": F.xxhash64("cell", "token"),
        "rest": F.expr("rest - passed"),
    }
    return members.selectExpr("*", following).withColumns(moved)
