"""Parsers for the app log, which has one JSON message per app launch or page view.

A *record* is a message whose payload is one JSON object with a device id (``common.mid``) and a 13-digit ``ts``.
A *page view* is a record with a ``page`` and no ``start``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import epoch_ms
from tillhouse.sources.payloads import (
    prefilter_messages,
    string_struct_type,
    with_parsed_body,
)

OBJECT_FIELDS = {
    "common": ("mid", "uid", "sid", "is_new", "ar", "ch", "vc", "os", "ba", "md"),
    "page": (
        "page_id",
        "last_page_id",
        "during_time",
        "item",
        "item_type",
        "from_pos_id",
        "from_pos_seq",
        "refer_id",
    ),
    "start": ("entry", "loading_time", "open_ad_id"),
    "err": ("error_code", "msg"),
}
LIST_FIELDS = {
    "displays": ("item", "item_type", "pos_id", "pos_seq"),
    "actions": ("action_id", "item", "item_type", "ts"),
}
SECTION_TYPES = {
    **{
        section: string_struct_type(fields) for section, fields in OBJECT_FIELDS.items()
    },
    **{
        section: f"array<{string_struct_type(fields)}>"
        for section, fields in LIST_FIELDS.items()
    },
}

IS_PAGE_VIEW = "page IS NOT NULL AND start IS NULL"
SEARCH_PREFILTER = {"item_type": ["keyword"]}

# Reported by devices that cannot determine their own id.
PLACEHOLDER_DEVICE_ID = "mid_0"
# Sentinel user id for records that have no user id.
SIGNED_OUT_UID = "-1"

_SECTION_BY_FIELD = {
    field: section for section, fields in OBJECT_FIELDS.items() for field in fields
}


def parse_log(
    messages: DataFrame, sections: Mapping[str, str] = SECTION_TYPES
) -> DataFrame:
    """Parse every message, adding one column per section plus ``ts`` and ``is_record``."""
    sections_ddl = ", ".join(
        f"{section}: {section_type}" for section, section_type in sections.items()
    )
    parsed = with_parsed_body(messages, f"{sections_ddl}, ts: string").select(
        *messages.columns, "body.*"
    )
    return parsed.withColumn("ts", epoch_ms("ts")).withColumn(
        "is_record", F.expr("ts IS NOT NULL AND coalesce(common.mid, '') <> ''")
    )


def parse_log_records(
    messages: DataFrame, fields: Sequence[str], where: str = "true"
) -> DataFrame:
    """Return ``msg_id``, ``ts`` and the requested fields for every record that matches ``where``.

    ``fields`` can name nested fields of ``common``, ``page``, ``start`` or ``err``, whole sections or message columns.
    The parser skips everything else. ``where`` may reference the fields and null-check any of those four sections.
    """
    sections = {
        section: string_struct_type(
            [name for name in field_names if name in fields or name == field_names[0]]
        )
        for section, field_names in OBJECT_FIELDS.items()
    }
    sections |= {
        field: SECTION_TYPES[field] for field in fields if field in SECTION_TYPES
    }
    nested_columns = [
        f"{_SECTION_BY_FIELD[field]}.{field}"
        for field in fields
        if field in _SECTION_BY_FIELD
    ]
    parsed = parse_log(messages, sections).selectExpr("*", *nested_columns)
    return parsed.filter(f"is_record AND ({where})").selectExpr("msg_id", "ts", *fields)


def parse_page_views(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``msg_id``, ``ts`` and the requested fields for every page view."""
    return parse_log_records(messages, fields, IS_PAGE_VIEW)


def parse_search_views(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return search result page views, with the search query as ``phrase``."""
    views = parse_log_records(
        prefilter_messages(messages, SEARCH_PREFILTER),
        ["item", "item_type", *fields],
        f"{IS_PAGE_VIEW} AND item_type = 'keyword' AND item IS NOT NULL",
    )
    return views.selectExpr("msg_id", "ts", "item AS phrase", *fields)
