"""Mixing sources to target weights by repeating and thinning their documents. Built-in functions only."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    WORD_PATTERN,
    checkpointed,
    temp_column_name,
    uniform_hash,
    expand_struct,
)

# A table of sources is broadcast up to this size. A larger one is joined under ``SALTS`` keys per source.
BROADCAST_THRESHOLD_BYTES = 8 << 20
NUM_SALTS = 16

# monotonically_increasing_id() keeps the partition above these bits and the row's index in it below.
_ROW_BITS = 33

SourceWeights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame, weights: SourceWeights, **settings: float
) -> DataFrame:
    """The mixed corpus: each row of ``plan_mix`` as often as its ``copies`` says, numbered from 1 in ``copy``."""
    planned = plan_mix(docs, weights, **settings)
    return planned.withColumn(
        "copy", F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies")))
    )


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    volume: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
    draws: int = 16,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Decide how often each document enters a mix of ``volume`` times the corpus's words.

    ``weights`` maps each ``source`` to its weight, zero if it is absent, or is a pattern that is dealt out over the
    sources in code-point order, again and again. The null source is a source of its own and comes last. Sources share
    the words by weight, but none gives more than ``max_epochs`` times its size; the excess goes to the others.

    A source's rate is its target over its size. A document is taken floor(rate) times, and once more if a hash of its
    id and size falls below the rate's fraction. Each source tries ``draws`` seeds for that hash and keeps the one that
    lands nearest its target, which matters for sources of few or very uneven documents.

    Adds ``size`` (words; 0 for a null text), ``source_size``, ``target``, ``copies`` and ``taken`` (words, repeats
    counted). A source without words has target 0 and gives no copies. Repeated rows all count and share their draw.
    """
    size = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")
    sized = docs.withColumn("size", size)
    sizes = checkpointed(sized.select("doc_id", F.col("source").cast("string"), "size"))
    sources = _add_weights(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    table_bytes = sources.selectExpr(
        "64 * count(*) + coalesce(sum(octet_length(source)), 0)"
    ).first()[0]
    is_small = table_bytes <= broadcast_bytes

    plan = _add_best_draws(
        _add_sampling_rates(sources, volume, max_epochs), sizes, seed, draws, is_small
    )
    slot = temp_column_name()
    rate = F.col(slot)["rate"]
    draw = F.col(slot)["draw"]
    copies = _sample_copy_count(rate, seed, draw)
    results = F.struct(
        F.col(slot)["source_size"].alias("source_size"),
        F.col(slot)["target"].alias("target"),
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )
    return expand_struct(_join_sources(sized, plan, slot, is_small), results).drop(slot)


def _add_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    """Add ``weight``. Sources are ranked by a range sort, so only one count per partition is collected."""
    if isinstance(weights, Mapping):
        named = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return checkpointed(
            sources.withColumn("weight", F.coalesce(*named, F.lit(0.0)))
        )
    ordered = sources.orderBy(F.asc_nulls_last("source"))
    numbered = checkpointed(
        ordered.withColumn("serial", F.monotonically_increasing_id())
    )
    partition = F.shiftright("serial", _ROW_BITS)
    counts = dict(numbered.groupBy(partition).count().collect())
    before = list(
        accumulate(
            (counts.get(index, 0) for index in range(max(counts, default=0))), initial=0
        )
    )
    rank = F.get(F.lit(before), partition.cast("int")) + F.col("serial") % (
        1 << _ROW_BITS
    )
    pattern = F.lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", F.get(pattern, (rank % len(weights)).cast("int"))
    ).drop("serial")


def _add_sampling_rates(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` and ``rate`` by raising the words per unit of weight until no further source hits its ceiling."""
    size = F.col("source_size")
    weight = F.col("weight")
    ceiling = size * float(max_epochs)
    level = 0.0
    while True:
        is_full = weight * level >= ceiling
        words_left = F.sum(size) * float(volume) - F.sum(
            F.when(is_full, ceiling).otherwise(0.0)
        )
        raised = sources.select(
            F.try_divide(words_left, F.sum(F.when(~is_full, weight)))
        ).first()[0]
        if raised is None or raised <= level:
            break
        level = raised
    target = F.least(weight * level, ceiling)
    return sources.withColumns(
        {"target": target, "rate": F.coalesce(F.try_divide(target, size), F.lit(0.0))}
    )


def _add_best_draws(
    sources: DataFrame, sizes: DataFrame, seed: int, draws: int, is_small: bool
) -> DataFrame:
    """Add ``draw``: the first of the draws under which the source's taken words miss its target by least."""
    totals = [
        F.sum(_sample_copy_count(F.col("plan.rate"), seed, F.lit(draw)) * F.col("size"))
        for draw in range(draws)
    ]
    tried = (
        _join_sources(sizes, sources, "plan", is_small)
        .groupBy("plan")
        .agg(F.array(*totals).alias("totals"))
    )
    misses = F.transform("totals", lambda total: F.abs(total - F.col("plan.target")))
    best = F.array_position(misses, F.array_min(misses)) - 1
    return checkpointed(tried.select("plan.*", best.cast("int").alias("draw")))


def _sample_copy_count(rate: Column, seed: int, draw: Column) -> Column:
    chance = uniform_hash(F.lit(seed), draw, "doc_id", "size")
    return F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")


def _join_sources(
    rows: DataFrame, sources: DataFrame, slot: str, is_small: bool
) -> DataFrame:
    """Add each row's source as the struct ``slot``, without gathering a large source in one task."""
    same_source = F.col("source").cast("string").eqNullSafe(F.col(slot)["source"])
    if is_small:
        return rows.join(
            F.broadcast(sources.select(F.struct("*").alias(slot))), same_source
        )
    salted = sources.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    same_salt = F.pmod(F.hash("doc_id"), F.lit(NUM_SALTS)) == F.col(slot)["salt"]
    joined = rows.join(
        salted.select(F.struct("*").alias(slot)), same_source & same_salt
    )
    return joined.withColumn(slot, F.col(slot).dropFields("salt"))
