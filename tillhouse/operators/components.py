"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Return ``node`` and ``component`` for every edge endpoint (``a`` and ``b``). A component's id is a member's id.

    Each iteration draws a new pseudo-random ranking, labels every node with the minimum-rank node within two hops, and
    merges nodes that share a label. A hub and its neighbours contract in one iteration and a path shrinks to a third of
    its length, so few iterations are needed and each is cheaper than the last. ``checkpoint`` truncates the lineage
    after each iteration.
    """
    edges = edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
    label_mappings = []
    while True:
        labelled_edges = checkpoint(_propagate_labels(edges, seed=len(label_mappings)))
        label_mappings.append(
            labelled_edges.selectExpr("a AS node", "new_a AS component").distinct()
        )
        remaining_edges = labelled_edges.filter("new_a <> new_b").selectExpr(
            "new_a AS a", "new_b AS b"
        )
        if remaining_edges.isEmpty():
            break
        edges = remaining_edges.distinct()

    components = label_mappings.pop()
    for mapping in reversed(label_mappings):
        final_labels = components.selectExpr("node AS component", "component AS final")
        joined = lookup_join(mapping, final_labels, ["component"], "left")
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _propagate_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Add the new endpoint labels ``new_a`` and ``new_b``. Every edge must be listed in both directions."""
    rank_exprs = ", ".join(
        f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS name)"
        for endpoint in "ab"
    )
    one_hop_min = edges.groupBy("b").agg(F.expr(f"min(least({rank_exprs})) AS best"))
    two_hop_min = (
        lookup_join(edges, one_hop_min, ["b"])
        .groupBy("a")
        .agg(F.expr("min(best).name AS new_a"))
    )
    return lookup_join(
        lookup_join(edges, two_hop_min, ["a"]), two_hop_min.toDF("b", "new_b"), ["b"]
    )
