"""Tests for comment moderation. All banned words and comments are synthetic."""

import pytest

from tests.compare import rows
from tests.shop import write_files
from tillhouse.plans.moderation.grading import start_moderation, with_grades
from tillhouse.plans.moderation.words import BANNED_WORDS, load_word_set


def test_load_overwrites_existing_word_set(spark, warehouse, tmp_path):
    first_dir = write_files(
        tmp_path / "first",
        {"a.txt": "zorp\r\n blip blap　,,Zorp", "sub/b.txt": "zorp", "c.bak": "old"},
    )
    load_word_set(spark, str(first_dir), warehouse.output_dir)
    assert rows(warehouse.read(BANNED_WORDS)) == [("Zorp",), ("blip blap",), ("zorp",)]
    load_word_set(
        spark,
        str(write_files(tmp_path / "second", {"a.txt": "zorp\r咕噜"})),
        warehouse.output_dir,
    )
    assert rows(warehouse.read(BANNED_WORDS)) == [("zorp",), ("咕噜",)]


def test_grades_comments_by_banned_word_matches(spark):
    expected = {
        "fine,zorp,,": (1, "P0", "zorp"),
        "zorp,fine": (0, "P1", "orp, zorp"),
        "fine, zorp": (0, "P1", "orp, zorp"),
        "fine，orp": (0, "P1", "orp"),
        "x" * 20_000 + "orp": (0, "P1", "orp"),
        "ZORP": (0, "", ""),
        ",": (0, "", ""),
        None: (0, "", ""),
    }
    comments_df = spark.createDataFrame([(text,) for text in expected], "msg string")
    graded_df = with_grades(
        comments_df, spark.createDataFrame([("zorp",), ("orp",)], "word string")
    )
    assert {row[0]: row[1:] for row in rows(graded_df)} == expected


def test_start_moderation_raises_without_word_set(warehouse):
    with pytest.raises(ValueError, match="No banned words"):
        start_moderation(warehouse)
