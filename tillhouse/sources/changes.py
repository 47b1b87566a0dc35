"""Parsers for the change data capture (CDC) feed: one envelope ``{op, before, after, source, ts_ms}`` per changed row.

A *change* is a message whose payload is one JSON object with a known ``op``, a source table and a 13-digit
``ts_ms``. Its *fields* come from ``after``, or from ``before`` for a delete, and are parsed as strings.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import epoch_ms, literal
from tillhouse.sources.payloads import (
    PayloadPrefilter,
    prefilter_messages,
    string_struct_type,
    with_parsed_body,
)

SHOP_DATABASE = "shop"

INSERT = ("c",)
UPDATE = ("u",)
NOT_DELETE = ("c", "u", "r")
ANY_OP = ("c", "u", "r", "d")

FIELD_MAP_TYPE = "map<string, string>"
IS_CHANGE = f"op IN {ANY_OP} AND source_table IS NOT NULL AND ts_ms IS NOT NULL"


def parse_envelopes(
    messages: DataFrame,
    image_type: str = FIELD_MAP_TYPE,
    before_type: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse each message's CDC envelope into columns, which are all null when ``readable`` is false.

    Both row images are parsed as ``image_type``, unless ``before_type`` gives a narrower schema for the before image.
    """
    source_type = string_struct_type(["db", "table", "server_id"])
    images_ddl = f"before: {before_type or image_type}, after: {image_type}"
    envelopes = with_parsed_body(
        messages,
        f"op: string, ts_ms: string, source: {source_type}, {images_ddl}",
        strict,
    ).selectExpr(
        *messages.columns,
        "body IS NOT NULL AS readable",
        "body.source.db",
        "body.source.table AS source_table",
        "body.source.server_id",
        "body.op",
        "body.ts_ms",
        "body.before",
        "body.after",
    )
    return envelopes.withColumn("ts_ms", epoch_ms("ts_ms"))


def parse_changes_with_all_fields(
    messages: DataFrame, tables: Collection[str] | None = None, strict: bool = False
) -> DataFrame:
    """Parse the changes to ``tables`` (all tables by default), with their fields in the map column ``fields``.

    With ``strict``, a payload that is present but not a JSON object fails the job instead of being skipped.
    """
    if tables is not None and not strict:
        messages = prefilter_messages(messages, {"table": tables})
    changes = parse_envelopes(messages, strict=strict).filter(IS_CHANGE)
    if tables is not None:
        changes = changes.filter(F.col("source_table").isin(list(tables)))
    return changes.withColumn("fields", F.expr("if(op = 'd', before, after)"))


@dataclass(frozen=True)
class StatusTransition:
    """A transition of the ``status`` field from ``origin`` (any non-null value by default) to ``to``."""

    status: str
    to: str
    origin: str | None = None

    def condition(self) -> str:
        before_predicate = (
            "IS NOT NULL" if self.origin is None else f"= {literal(self.origin)}"
        )
        return f"before.`{self.status}` {before_predicate} AND after.`{self.status}` = {literal(self.to)}"


@dataclass(frozen=True)
class ChangeSelection:
    """A filter and projection over the changes of one source table.

    For each field in ``previous``, the value before the change is returned as ``before_<field>``.
    """

    table: str
    fields: Sequence[str]
    ops: Sequence[str] = ANY_OP
    transition: StatusTransition | None = None
    database: str | None = None
    previous: Sequence[str] = ()
    rename: Mapping[str, str] = field(default_factory=dict)

    def condition(self) -> str:
        """Return the SQL predicate that a parsed change must satisfy."""
        conditions = [
            f"source_table = {literal(self.table)}",
            f"op IN ({', '.join(map(literal, self.ops))})",
        ]
        if self.database is not None:
            conditions.append(f"db = {literal(self.database)}")
        if self.transition is not None:
            conditions.append(self.transition.condition())
        return " AND ".join(conditions)

    def marks(self) -> PayloadPrefilter:
        """Return the raw-payload prefilter for this selection, excluding the table name."""
        if self.transition:
            return {self.transition.status: (self.transition.to,)}
        return {"op": tuple(self.ops)} if len(self.ops) == 1 else {}

    def new_members(self) -> list[str]:
        """Return the fields to parse from the ``after`` image."""
        return [*self.fields, *self._status]

    def old_members(self) -> list[str]:
        """Return the fields to parse from the ``before`` image."""
        return [
            *(self.fields if "d" in self.ops else ()),
            *self.previous,
            *self._status,
        ]

    @property
    def _status(self) -> list[str]:
        return [self.transition.status] if self.transition else []

    def rows(
        self, changes: DataFrame, envelope_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Filter ``parse_changes`` output and select ``msg_id``, ``ts_ms``, ``envelope_columns`` and the fields."""
        value_template = (
            "if(op = 'd', before.`{0}`, after.`{0}`)"
            if "d" in self.ops
            else "after.`{0}`"
        )
        return changes.filter(self.condition()).selectExpr(
            "msg_id",
            "ts_ms",
            *envelope_columns,
            *[
                f"{value_template.format(name)} AS `{self.rename.get(name, name)}`"
                for name in self.fields
            ],
            *[f"before.`{name}` AS `before_{name}`" for name in self.previous],
        )

    def read(
        self, messages: DataFrame, envelope_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Parse raw messages and apply ``rows``, for jobs that need only this selection."""
        return self.rows(_parse_candidate_changes(messages, [self]), envelope_columns)


def parse_changes(messages: DataFrame, *selections: ChangeSelection) -> DataFrame:
    """Parse the changes matching any of ``selections`` in one pass. Use ``ChangeSelection.rows`` to extract each."""
    changes = _parse_candidate_changes(messages, selections).filter(
        build_selection_predicate(selections)
    )
    return changes.selectExpr(
        "msg_id", "ts_ms", "db", "source_table", "op", "before", "after"
    )


def get_change_schema(selections: Sequence[ChangeSelection]) -> str:
    """Return the output schema of ``parse_changes`` as a DDL string."""
    after_type, before_type = _get_image_types(selections)
    return f"msg_id bigint, ts_ms bigint, db string, source_table string, op string, before {before_type}, after {after_type}"


def build_selection_predicate(selections: Sequence[ChangeSelection]) -> str:
    """Build a SQL predicate for parsed changes that match any of ``selections``."""
    return " OR ".join(f"({selection.condition()})" for selection in selections)


def _get_image_types(selections: Sequence[ChangeSelection]) -> tuple[str, str]:
    after_fields = dict.fromkeys(
        name for selection in selections for name in selection.new_members()
    )
    before_fields = dict.fromkeys(
        name for selection in selections for name in selection.old_members()
    )
    return string_struct_type(after_fields), string_struct_type(before_fields or ["id"])


def _parse_candidate_changes(
    messages: DataFrame, selections: Sequence[ChangeSelection]
) -> DataFrame:
    # Merge prefilters that differ only by table so they share one text search.
    prefilters = {}
    for selection in selections:
        prefilter = selection.marks()
        prefilters.setdefault(tuple(prefilter.items()), {"table": [], **prefilter})[
            "table"
        ].append(selection.table)
    candidates = prefilter_messages(messages, *prefilters.values())
    return parse_envelopes(candidates, *_get_image_types(selections)).filter(IS_CHANGE)
