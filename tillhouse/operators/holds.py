"""Holds: fixed-length windows, each started by a key's first event or its first event after the previous hold expires.

Unlike a session window, a hold isn't extended by the events inside it, so each start depends on the previous one. That
chain is resolved by pointer doubling, rather than by scanning a key's entire history in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import materialize

HOLDS_PER_SLICE = 60


def find_hold_starts(events: DataFrame, key: str, length: int) -> DataFrame:
    """Return the ``key`` and ``at`` of each event that starts a hold.

    ``events`` must have one row per key and integer timestamp ``at``.
    """
    linked_events = materialize(_with_successors(events.select(key, "at"), key, length))
    hold_starts = linked_events.filter("opens").select(key, "at")
    pointers = linked_events.filter("successor IS NOT NULL")
    while not pointers.isEmpty():
        targets = pointers.groupBy(key, F.expr("successor AS at")).agg(
            F.expr("max(opens) AS reached")
        )
        hold_starts = hold_starts.union(targets.filter("reached").select(key, "at"))
        # Prune events that are neither a known start nor a pointer target, since they can never start a hold, and
        # double the remaining pointers.
        pointers = materialize(
            pointers.join(targets, [key, "at"], "left")
            .filter("opens OR reached IS NOT NULL")
            .join(
                pointers.selectExpr(key, "at AS successor", "successor AS further"),
                [key, "successor"],
            )
            .selectExpr(key, "at", "opens OR reached AS opens", "further AS successor")
        )
    return hold_starts.distinct()


def _with_successors(events: DataFrame, key: str, length: int) -> DataFrame:
    """Add ``opens`` and ``successor``, which depend only on neighbouring events.

    ``opens`` is true for a key's first event and after a gap of at least ``length``. ``successor`` is the event that
    would start the next hold if this one started a hold, or null if a gap already marks that event as a start. Windows
    are partitioned by key and time slice, and events near a slice boundary are replicated into the adjacent slice.
    """
    slice_width = HOLDS_PER_SLICE * length
    slice_window = Window.partitionBy(key, "slice")
    asc_window = slice_window.orderBy("at")
    desc_window = slice_window.orderBy(F.desc("at"))
    neighbour_columns = {
        "previous": F.lag("at").over(asc_window),
        "last_held": F.max("at").over(
            asc_window.rangeBetween(Window.unboundedPreceding, length - 1)
        ),
        "first_beyond": F.min("at").over(
            desc_window.rangeBetween(Window.unboundedPreceding, -length)
        ),
    }
    return (
        events.selectExpr(
            "*",
            f"explode(sequence((at - {2 * length}) div {slice_width}, (at + {length}) div {slice_width})) AS slice",
        )
        .withColumns(neighbour_columns)
        .filter(f"slice = at div {slice_width}")
        .selectExpr(
            key,
            "at",
            f"previous IS NULL OR at - previous >= {length} AS opens",
            f"if(first_beyond - last_held < {length}, first_beyond, NULL) AS successor",
        )
    )
