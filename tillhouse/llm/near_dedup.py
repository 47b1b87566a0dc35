"""Group near-duplicate documents using SetSketch LSH banding, pair estimation, verification and connected components.

Documents with identical shingle sets are first collapsed into one node. Each node is then compared with the leaders
(smallest node ids) of a few of its buckets, which connects a large cluster of near duplicates in linear time. Other
pairs that share a bucket are compared only if they are still in different components. Oversized buckets use prefix
filtering on the rarest shingles (``prefix_cells``), which loses no edges and avoids all-pairs comparison of clusters
just below the threshold. A task needs memory of about 30 times the size of its longest text.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import set_sketch
from tillhouse.llm.frames import (
    DOC_KEY,
    NULL_ID,
    join_results,
    checkpointed,
    join_texts,
    frees_its_scratch,
    apply_arrow_udf,
    select_keyed_texts,
    bloom_prefilter,
    temp_column_name,
    expand_struct,
)
from tillhouse.llm.prefix_cells import (
    MAX_DEPTH,
    gather,
    may_match,
    meetings,
    explode_prefix_entries,
    prefix_lengths,
)
from tillhouse.llm.rarity import NUM_HASH_BUCKETS, count_token_frequencies
from tillhouse.llm.texts import (
    GOLDEN_GAMMA,
    Block,
    to_list_array,
    enumerate_groups,
    mix64,
    map_blocks,
    sorted_distinct,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join, semi_join

# The first pass compares each node with this many bucket leaders, choosing those that share the most bands with it.
INITIAL_CANDIDATES = 4
# Buckets larger than this use prefix filtering instead of all-pairs comparison.
MAX_PAIRWISE_BUCKET_SIZE = 8
# Up to this many shingles, hashed counts are accurate enough to find the rare ones. Above it, exact counts are
# computed with a shuffle.
HASHED_SHINGLES = 16 * NUM_HASH_BUCKETS
# Parity bitmap size in 64-bit words. The Hamming distance between two bitmaps is a lower bound on the size of the
# symmetric difference of their shingle sets.
_PARITY_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Documents match if their shingle sets have Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words with A-Z lowercased, or all the words of a shorter text. A pair is
    a candidate if all ``rows`` registers agree in at least one of the ``bands``. The defaults miss three pairs per
    million at similarity 0.8, and fewer above it. A lower threshold needs fewer rows or more bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 5

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, so that pairs on the boundary are compared without rounding error."""
        return Fraction(self.threshold).limit_denominator(1000)


def group_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` (whether the row has that id).

    A text with no words has no shingles and matches nothing. Duplicate rows get the same result. A group with only
    null ids has a null ``component_id``, and its rows are marked ``kept``.
    """

    def build_result_struct(assignment: Column) -> Column:
        return F.struct(
            assignment.n_shingles.alias("n_shingles"),
            F.when(assignment.first.doc != NULL_ID, assignment.first.doc).alias(
                "component_id"
            ),
            (assignment.first.doc == assignment.doc).alias("kept"),
        )

    return join_results(
        docs,
        _find_group_representatives(select_keyed_texts(docs), resemblance),
        build_result_struct,
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, even if ids or entire rows are duplicated."""
    key_col = temp_column_name()
    representatives = (
        _find_group_representatives(select_keyed_texts(docs), resemblance)
        .select("first.*")
        .distinct()
    )
    marked_df = join_results(
        docs, representatives, lambda key: F.struct(key.alias(key_col))
    )
    return (
        marked_df.filter(F.col(key_col).isNotNull())
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def drop_duplicates_by_original_text(
    docs: DataFrame,
    originals: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Of documents that were near duplicates before they were shortened, keep the one with the smallest id.

    ``originals`` holds their earlier texts under the same ids; its other rows take no part. A document stays if its id
    is null, is unknown there, or is also that of an original which leads its group.
    """
    texts = select_keyed_texts(originals)
    id_col = temp_column_name()
    doc_ids = checkpointed(
        select_keyed_texts(docs)
        .select("doc")
        .filter(F.col("doc") != NULL_ID)
        .distinct()
    )
    groups_df = _find_group_representatives(
        bloom_prefilter(texts, doc_ids, "doc"), resemblance, only=doc_ids
    )
    duplicate_flags = groups_df.groupBy(F.col("doc").alias(id_col)).agg(
        F.expr("every(first.doc <> doc) AS is_copy")
    )
    return docs.join(
        checkpointed(duplicate_flags.filter("is_copy").select(id_col)),
        F.col("doc_id") == F.col(id_col),
        "left_anti",
    )


@frees_its_scratch
def _find_group_representatives(
    texts: DataFrame, resemblance: SimilarityConfig, only: DataFrame | None = None
) -> DataFrame:
    """Return ``n_shingles`` and ``first`` (the smallest key in the group) for each ``DOC_KEY``.

    If ``only`` is given, the input is restricted to its ``doc`` values.
    """

    def sketch_block(block: Block) -> dict[str, object]:
        sets = _compute_shingle_sets(block, resemblance.shingle_words)
        sizes = np.fromiter(map(len, sets), np.int64)
        registers = set_sketch.compute_sketches(
            np.concatenate(sets), sizes, resemblance.bands * resemblance.rows
        )
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return {
            "size": sizes,
            "digest": digests,
            "registers": [row.tobytes() for row in registers],
        }

    sketched_texts = expand_struct(
        texts,
        apply_arrow_udf(
            map_blocks(sketch_block),
            "size long, digest binary, registers binary",
            "text",
        ),
    )
    sketches = sketched_texts.drop("text")
    sketches = checkpointed(
        sketches if only is None else sketches.join(only, "doc", "left_semi")
    )
    distinct_sets = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min(F.struct(*DOC_KEY, "size", "registers")).alias("set"))
    )
    nodes = checkpointed(
        distinct_sets.select(
            F.monotonically_increasing_id().alias("node"), "digest", "set.*"
        )
    )

    groups_df = _add_components(nodes, _find_components(nodes, texts, resemblance))
    representatives = groups_df.groupBy("component").agg(
        F.min(F.struct(*DOC_KEY)).alias("first")
    )
    digest_lookup = lookup_join(groups_df, representatives, ["component"]).select(
        "digest", "first"
    )
    documents = (
        sketches.select(*DOC_KEY, "size", "digest")
        .distinct()
        .join(digest_lookup, "digest", "left")
    )
    representative = F.coalesce("first", F.struct(*DOC_KEY))
    return documents.select(
        *DOC_KEY, F.col("size").alias("n_shingles"), representative.alias("first")
    )


def _compute_shingle_sets(block: Block, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    starts, ends = block.words()
    word_counts = block.counts(starts)
    # Zero padding between texts completes the single shingle of a short text.
    padded_hashes = np.zeros(len(starts) + shingle_words * (len(block) + 1), np.uint64)
    padding_offsets = shingle_words * np.arange(len(block))
    padded_hashes[np.arange(len(starts)) + np.repeat(padding_offsets, word_counts)] = (
        block.lowered().hashes(starts, ends)
    )
    shingles = padded_hashes[:-shingle_words]
    for offset in range(1, shingle_words):
        shingles = (
            shingles * GOLDEN_GAMMA + padded_hashes[offset : offset - shingle_words]
        )
    shingles = mix64(shingles)
    slice_starts = np.cumsum(word_counts) - word_counts + padding_offsets
    slice_ends = slice_starts + np.maximum(
        word_counts - shingle_words + 1, word_counts > 0
    )
    return [
        sorted_distinct(shingles[start:end])
        for start, end in zip(slice_starts, slice_ends)
    ]


def _compute_parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    num_bits = 64 * _PARITY_WORDS
    return np.packbits(
        np.bincount((shingles % num_bits).view(np.int64), minlength=num_bits) & 1
    ).view(np.int64)


def _get_bucket_members(nodes: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Return one row per node and non-singleton LSH ``bucket``, with the bucket's ``leader`` and ``members`` count."""
    band_bytes = 2 * resemblance.rows
    offsets = range(1, resemblance.bands * band_bytes, band_bytes)
    bucket_keys = [
        F.xxhash64(F.lit(offset), F.substring("registers", offset, band_bytes))
        for offset in offsets
    ]
    banded_df = nodes.select(
        "node", "size", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    bucket_stats = banded_df.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("members")
    )
    return lookup_join(banded_df, bucket_stats.filter("members > 1"), ["bucket"])


def _add_shingle_sets(
    nodes: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Add each node's ``shingles`` and ``parity`` bitmap, recomputed from its text."""

    def shingle_block(block: Block) -> dict[str, object]:
        sets = _compute_shingle_sets(block, resemblance.shingle_words)
        shingles = to_list_array(
            np.concatenate(sets).view(np.int64), np.fromiter(map(len, sets), np.int64)
        )
        return {"shingles": shingles, "parity": list(map(_compute_parity_bitmap, sets))}

    shingle_struct = apply_arrow_udf(
        map_blocks(shingle_block), "shingles array<long>, parity array<long>", "text"
    )
    return expand_struct(join_texts(nodes, texts), shingle_struct).select(
        "node", "size", "registers", "shingles", "parity"
    )


@frees_its_scratch
def _find_components(
    nodes: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for every node that shares a bucket with another node."""
    members = checkpointed(_get_bucket_members(nodes, resemblance))
    sets = checkpointed(
        _add_shingle_sets(semi_join(nodes, members, "node"), texts, resemblance)
    )

    shared_band_counts = (
        members.filter("leader < node")
        .groupBy(F.col("leader").alias("a"), F.col("node").alias("b"))
        .count()
    )
    rank = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("count"), "a"))
    leader_pairs = (
        shared_band_counts.withColumn("rank", rank)
        .filter(F.col("rank") <= INITIAL_CANDIDATES)
        .select("a", "b")
    )
    components = connected_components(
        checkpointed(_confirmed(leader_pairs, sets, resemblance)), checkpointed
    )
    assignments = checkpointed(_add_components(sets.select("node"), components))

    unresolved_df = checkpointed(
        _filter_multi_component_buckets(members.join(assignments, "node"))
    )
    if unresolved_df.isEmpty():
        return assignments
    candidate_pairs = _find_cross_component_pairs(
        _find_bucket_candidates(
            unresolved_df.filter(f"members <= {MAX_PAIRWISE_BUCKET_SIZE}"), sets
        ),
        resemblance,
    )
    large_bucket_nodes = checkpointed(
        unresolved_df.filter(f"members > {MAX_PAIRWISE_BUCKET_SIZE}")
        .select("node", "component", "size")
        .distinct()
    )
    if not large_bucket_nodes.isEmpty():
        candidate_pairs = candidate_pairs.union(
            _find_cross_component_pairs(
                _find_prefix_candidates(large_bucket_nodes, sets, resemblance),
                resemblance,
            )
        )
    component_edges = checkpointed(
        _confirmed(candidate_pairs, sets, resemblance).select("bridge.*").distinct()
    )
    if component_edges.isEmpty():
        return assignments
    merged_df = _add_components(
        assignments.toDF("member", "node"),
        connected_components(component_edges, checkpointed),
    )
    return merged_df.selectExpr("member AS node", "component")


def _add_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span more than one component."""
    bucket_flags = members.groupBy("bucket").agg(
        F.expr("min(component) < max(component) AS is_mixed")
    )
    return semi_join(members, bucket_flags.filter("is_mixed"), "bucket")


def _find_bucket_candidates(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pair each member with every ``other`` in its bucket. Expects buckets of at most ``MAX_PAIRWISE_BUCKET_SIZE``."""
    enriched_df = members.join(
        sets.selectExpr("node", "size AS rest", "parity"), "node"
    )
    member_list = F.collect_list(
        F.struct("node", "component", "size", "rest", "parity")
    ).alias("mates")
    return (
        enriched_df.groupBy("bucket")
        .agg(member_list)
        .selectExpr("inline(mates)", "explode(mates) AS other")
    )


def _find_prefix_candidates(
    nodes: DataFrame, sets: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Pair each of the ``nodes`` with every ``other`` that shares one of its rarest shingles.

    For each shingle, the component with the most entries does not probe for matches, so it is never self-joined.
    """
    similarity = resemblance.fraction
    select_prefixes = (
        _select_prefixes_by_hash
        if nodes.agg(F.sum("size")).first()[0] <= HASHED_SHINGLES
        else _select_prefixes_by_count
    )
    selected_prefixes = select_prefixes(
        bloom_prefilter(sets.select("node", "shingles"), nodes, "node"), similarity
    )
    prefixes = checkpointed(selected_prefixes.join(nodes, "node"))
    entries = explode_prefix_entries(prefixes, similarity)
    counts_by_token = entries.groupBy("token", "component").count().groupBy("token")
    token_stats = counts_by_token.agg(
        F.expr("max(struct(count, component)).component AS largest"),
        F.expr("count(*) AS components"),
    )
    shared_entries = lookup_join(
        entries, token_stats.filter("components > 1"), ["token"]
    )
    flagged_entries = shared_entries.selectExpr(
        *entries.columns, "component <> largest AS asks"
    )
    cell_entries = gather(flagged_entries, prefixes, ["node"], similarity)
    return meetings(cell_entries.join(sets.select("node", "parity"), "node"), ["node"])


def _select_prefixes_by_hash(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each ``node`` with its rarest shingles as ``prefix``, selected row by row using hashed counts."""
    frequencies = count_token_frequencies(
        sets.select("shingles"), lambda batch: [batch["shingles"].flatten().to_numpy()]
    )

    def select_rarest(shingle_lists: pa.Array) -> pa.Array:
        shingles = shingle_lists.flatten().to_numpy()
        sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
        order = np.argsort(
            np.repeat(np.arange(len(sizes)), sizes) << 8 | frequencies.of(shingles),
            kind="stable",
        )
        lengths = prefix_lengths(sizes, similarity)
        row, position = enumerate_groups(lengths)
        return to_list_array(
            shingles[order[(np.cumsum(sizes) - sizes)[row] + position]], lengths
        )

    return sets.select(
        "node",
        apply_arrow_udf(select_rarest, "array<long>", "shingles").alias("prefix"),
    )


def _select_prefixes_by_count(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each ``node`` with its rarest shingles as ``prefix``, selected using exact counts.

    Exact counts distinguish shingles shared across a cluster from those unique to one member at any corpus size.
    """
    p, q = similarity.as_integer_ratio()
    exploded_df = sets.select("node", F.explode("shingles").alias("shingle"))
    counted_df = lookup_join(
        exploded_df,
        exploded_df.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
        "left",
    )
    sorted_df = counted_df.groupBy("node").agg(
        F.expr("sort_array(collect_list(struct(count, shingle))).shingle AS own")
    )
    return sorted_df.selectExpr(
        "node",
        f"slice(own, 1, int(size(own) * {q - p}L div {q}) + {MAX_DEPTH}) AS prefix",
    )


def _find_cross_component_pairs(
    candidates: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return distinct pairs ``a`` < ``b`` from different components that pass the ``rest`` and ``parity`` filters.

    ``bridge`` holds the two components that would be merged if the pair matches.
    """
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(parity[{i}] ^ other.parity[{i}])" for i in range(_PARITY_WORDS)
        )
    )
    return (
        candidates.filter("other.component <> component")
        .filter(
            may_match(
                F.expr("size + other.size"),
                F.least("rest", "other.rest"),
                hamming_distance,
                resemblance.fraction,
            )
        )
        .select(
            *_order_pair_columns("node"),
            F.struct(*_order_pair_columns("component")).alias("bridge"),
        )
        .distinct()
    )


def _order_pair_columns(name: str) -> list[Column]:
    return [
        F.least(name, f"other.{name}").alias("a"),
        F.greatest(name, f"other.{name}").alias("b"),
    ]


def _confirmed(
    pairs: DataFrame, sets: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Keep the pairs that meet the Jaccard threshold. Sketches are compared first to shuffle fewer full sets."""

    def may_reach_threshold(
        left: pa.Array, left_sizes: pa.Array, right: pa.Array, right_sizes: pa.Array
    ) -> pa.Array:
        a, b = (
            np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(
                len(sketches), -1
            )
            for sketches in (left, right)
        )
        comparison = set_sketch.SketchComparison(
            a, left_sizes.to_numpy(), b, right_sizes.to_numpy()
        )
        return pa.array(comparison.may_reach(resemblance.threshold))

    def join_both_sides(pairs_df: DataFrame, *columns: str) -> DataFrame:
        joined_df = pairs_df = checkpointed(pairs_df)
        for side in "ab":
            side_df = sets.selectExpr(
                f"node AS {side}", *[f"{name} AS {side}_{name}" for name in columns]
            )
            # Force a sort-merge join: Spark's size estimate assumes one element per array, so it would otherwise
            # broadcast sets many times larger than the broadcast threshold.
            joined_df = joined_df.join(
                bloom_prefilter(side_df, pairs_df, side).hint("merge"), side
            )
        return joined_df

    is_likely_match = apply_arrow_udf(
        may_reach_threshold, "boolean", "a_registers", "a_size", "b_registers", "b_size"
    )
    likely_pairs = (
        join_both_sides(pairs, "registers", "size")
        .filter(is_likely_match)
        .select(pairs.columns)
    )
    p, q = resemblance.fraction.as_integer_ratio()
    overlap_sql = "size(array_intersect(a_shingles, b_shingles))"
    total_size_sql = "size(a_shingles) + size(b_shingles)"
    return (
        join_both_sides(likely_pairs, "shingles")
        .filter(f"{overlap_sql} * {p + q}L >= ({total_size_sql}) * {p}L")
        .select(pairs.columns)
    )
