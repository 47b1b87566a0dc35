"""Synthetic shop data for tests: message builders and an input directory to write the messages to."""

import datetime
import itertools
import json
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.functions.labels import AGE_BANDS
from tillhouse.sources.inputs import LOOKUP_SCHEMAS, TOPIC_SCHEMAS

# 2025-06-01 00:00:00 in the shop's time zone.
MIDNIGHT_MS = 1_748_707_200_000

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(5,3)": pa.decimal128(5, 3),
}
_WEIGHTED_VALUES = {
    "device": ("iOS", "Android"),
    "search": ("tech", "home", "unknown"),
    "time": ("凌晨", "早晨", "上午", "下午", "夜间"),
    "price": ("low", "mid", "high"),
    "category": ("Gadgets", "Kitchen"),
    "brand": ("Acme", 'Bolt, "the" brand'),
}

LOOKUPS = {
    "sku_info": [
        ("1", "1", "Phone", "4999.00", "1", "31"),
        ("2", "1", 'Lamp "Two"\r\n ', "020.50", "2", "32"),
        ("3", "2", "", None, "3", "33"),
        ("4", None, None, "1500.00", "9", "34"),
        ("5", "9", " Pan 🍳 ", "n/a", "4", "35"),
        ("6", "2", "Kettle", "80.00", None, "21"),
    ],
    "spu_info": [("1", "Phones"), ("2", None)],
    "base_trademark": [
        ("1", "Acme"),
        ("2", 'Bolt, "the" brand'),
        ("3", ""),
        ("4", "Acme"),
    ],
    "base_category": [
        ("11", 1, "Gadgets", None),
        ("12", 1, "Kitchen", None),
        ("13", 1, "", None),
        ("21", 2, "Mobile", "11"),
        ("22", 2, None, "12"),
        ("23", 2, "Orphans", "99"),
        ("24", 2, "Nameless", "13"),
        ("31", 3, "手机", "21"),
        ("32", 3, "台灯", "22"),
        ("33", 3, "耳机", "23"),
        ("34", 3, "", "24"),
        ("35", 3, "台灯,手机", "22"),
        ("9", 3, "台灯", "21"),
    ],
    "base_province": [("1", "North"), ("2", "North"), ("3", None)],
    "base_dic": [
        ("1101", "Card"),
        ("1102", None),
        ("1201", "Good"),
        ("1202", None),
        ("1501", "Return"),
        ("1301", "Broken"),
    ],
    "category_compare_dic": [
        (2, "Gadgets", "toys"),
        (1, "Gadgets", "tech"),
        (3, "Kitchen", "home"),
        (4, "", "none"),
    ],
    "age_weights": [
        (
            feature,
            value,
            band,
            Decimal((175 * (i + 3 * j + len(feature))) % 1000) / 1000,
        )
        for feature, values in _WEIGHTED_VALUES.items()
        for j, value in enumerate(values)
        for i, band in enumerate(AGE_BANDS)
    ],
    "general_lexicon": [(1, "水壶", "word"), (2, " 坛", "unit"), (3, None, None)],
    "search_phrases": [(1, "2坛水壶"), (2, None)],
    "batch_cuts": [
        (1, datetime.datetime.fromisoformat("2025-06-06 19:58:40+08:00")),
        (2, datetime.datetime.fromisoformat("2025-06-06 19:59:50+08:00")),
    ],
    # The banned words are made up for the tests.
    "text_files": [
        ("words/a.txt", "zorp\r\n blip blap\t,咕噜　\n\nzorp,Zorp\rzorpix"),
        ("words/more/b.txt", "噜咕, orp"),
        ("words/a.txt.bak", "fine"),
        ("lexicon/a.txt", "手机\r\n手机壳\n台灯\n\n机壳\nab\n 耳机"),
        (
            "regions/a.txt",
            "11\n12 \n13 a,b\r\n14 a, b ,c,d\n14 ,,\nx1 a\n15\ta\n\n16 " + "x" * 51,
        ),
    ],
}


def change(
    table: str,
    op: str,
    ts_ms: object,
    after: dict | None = None,
    before: dict | None = None,
    db: str = "shop",
) -> dict:
    """Build a change data capture (CDC) message."""
    return {
        "op": op,
        "before": before,
        "after": after,
        "source": {"db": db, "table": table, "server_id": 7},
        "ts_ms": ts_ms,
    }


def insert(table: str, ts_ms: int, **fields: object) -> dict:
    return change(table, "c", ts_ms, after=fields)


def make_page_view(
    ts: object, mid: str = "m1", page: dict | None = None, **common: object
) -> dict:
    """Build a page view event for the app log."""
    return {
        "common": {"mid": mid, **common},
        "page": page or {"page_id": "home"},
        "ts": ts,
    }


class Shop:
    """A test input directory with all lookup tables and three empty topics. Messages are appended file by file."""

    def __init__(self, folder: Path, **lookup_overrides: list[tuple]):
        self.folder = folder
        self._file_numbers = itertools.count()
        self._message_ids = itertools.count(1)
        for name, schema in LOOKUP_SCHEMAS.items():
            self._write(name, schema, lookup_overrides.get(name, LOOKUPS[name]))
        for topic in TOPIC_SCHEMAS:
            self.deliver_rows(topic, [])

    def deliver(self, topic: str, *payloads: dict | str | None) -> None:
        """Append one file of messages to ``topic``, with sequential IDs and arrival times one second apart."""
        ids = itertools.islice(self._message_ids, len(payloads))
        self.deliver_rows(
            topic,
            [
                make_message_row(msg_id, MIDNIGHT_MS + 1000 * msg_id, p)
                for msg_id, p in zip(ids, payloads)
            ],
        )

    def deliver_rows(self, topic: str, rows: Iterable[tuple]) -> None:
        self._write(topic, TOPIC_SCHEMAS[topic], rows)

    def _write(self, name: str, ddl: str, rows: Iterable[tuple]) -> None:
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[data_type])
                for column, data_type in map(str.split, ddl.split(", "))
            ]
        )
        folder = self.folder / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        temp_path = folder / f"_part-{next(self._file_numbers)}"
        pq.write_table(table, temp_path)
        temp_path.rename(folder / f"{temp_path.name[1:]}.parquet")


def make_message_row(
    msg_id: int, arrived_ms: int, payload: dict | str | None, key: str | None = None
) -> tuple:
    """Build a topic row, serialising a dict payload to JSON."""
    arrived_at = datetime.datetime.fromtimestamp(0, datetime.UTC) + datetime.timedelta(
        milliseconds=arrived_ms
    )
    return (
        msg_id,
        arrived_at,
        (
            json.dumps(payload, ensure_ascii=False)
            if isinstance(payload, dict)
            else payload
        ),
        key,
    )


def write_files(folder: Path, contents: Mapping[str, str]) -> Path:
    """Write UTF-8 files under ``folder`` without newline translation, and return the folder."""
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return folder


def simulate_crash_before_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit from a job's checkpoint, as if the job crashed just before committing that batch."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink()
