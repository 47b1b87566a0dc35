import pytest

from tests.compare import rows
from tests.shop import MIDNIGHT_MS, change, insert, write_files
from tillhouse.plans.dim import catalog, regions
from tillhouse.plans.dim.tables import Dimensions, start_dimension_sync


def rule(sink_table="dim_user", sink_columns="nick_name,gender"):
    return {
        "source_table": "user_info",
        "sink_table": sink_table,
        "sink_columns": sink_columns,
        "sink_row_key": "id",
    }


@pytest.fixture
def users(warehouse, shop):
    shop.deliver("topic_config", insert("table_process_dim", MIDNIGHT_MS, **rule()))
    shop.deliver(
        "topic_db",
        change(
            "user_info",
            "u",
            MIDNIGHT_MS + 1,
            {"id": 9, "nick_name": "new", "gender": ""},
        ),
        insert(
            "user_info", MIDNIGHT_MS, id=9, nick_name="old", gender="F", user_level=2
        ),
        insert("user_info", MIDNIGHT_MS, id=10, nick_name="before", gender="M"),
        change("user_info", "d", MIDNIGHT_MS + 1, before={"id": 10}),
        insert("user_info", MIDNIGHT_MS + 2, id=10, nick_name="again"),
        change(
            "user_info",
            "c",
            MIDNIGHT_MS,
            {"id": 11, "nick_name": "staged"},
            db="shop_staging",
        ),
    )
    return Dimensions(warehouse.run(start_dimension_sync))


def test_get_and_scan_return_merged_cells(users):
    assert users.get("dim_user", "9") == {"nick_name": "new", "gender": "F"}
    assert users.get("dim_user", "11") is None
    assert users.get("no_such_table", "9") is None
    assert rows(users.scan("dim_user", limit=1)) == [("10", {"nick_name": "again"})]


def test_column_added_to_rule_is_backfilled(users, warehouse, shop):
    shop.deliver(
        "topic_config",
        change(
            "table_process_dim",
            "u",
            MIDNIGHT_MS + 5,
            rule(sink_columns="user_level"),
            rule(),
        ),
    )
    assert Dimensions(warehouse.run(start_dimension_sync)).get("dim_user", "9") == {
        "user_level": "2"
    }
    assert users.get("dim_user", "9") == {"nick_name": "new", "gender": "F"}


def test_published_dimensions_can_be_queried_in_sql(spark, users, warehouse):
    catalog.publish_dimensions(warehouse, "published")
    assert rows(spark.table("published.dim_user")) == rows(users.cells())


def test_rule_update_recreates_empty_table_and_keeps_old_files(
    spark, warehouse, shop, tmp_path
):
    def apply_rule_changes(after_msg_id):
        actions = catalog.derive_table_actions(
            warehouse.inputs.topic("topic_config").filter(f"msg_id > {after_msg_id}")
        )
        return catalog.apply_table_actions(
            actions, "lifecycle", str(tmp_path / "catalog")
        )

    shop.deliver(
        "topic_config",
        *[
            insert("table_process_dim", MIDNIGHT_MS, **rule(name))
            for name in ("dim_user", "Odd Name")
        ],
    )
    assert apply_rule_changes(after_msg_id=0) == ["Odd Name", "dim_user"]
    spark.sql("INSERT INTO lifecycle.dim_user VALUES ('dim_user', '1', 'gender', 'F')")
    shop.deliver(
        "topic_config",
        change("table_process_dim", "u", MIDNIGHT_MS + 1, rule(), rule()),
        change("table_process_dim", "d", MIDNIGHT_MS + 1, before=rule("Odd Name")),
    )
    assert apply_rule_changes(after_msg_id=2) == ["dim_user"]
    assert spark.table("lifecycle.dim_user").isEmpty()
    assert list((tmp_path / "catalog").rglob("*.parquet"))


def test_apply_table_actions_rejects_database_with_managed_tables(
    spark, warehouse, tmp_path
):
    spark.sql(f"CREATE DATABASE shared LOCATION '{tmp_path / 'shared'}'")
    spark.sql("CREATE TABLE shared.dim_user (id int) USING parquet")
    with pytest.raises(ValueError, match="managed tables"):
        catalog.apply_table_actions(
            catalog.derive_table_actions(warehouse.inputs.topic("topic_config")),
            "shared",
            str(tmp_path),
        )


def test_region_load_appends_valid_lines_and_quarantines_invalid_lines(
    spark, warehouse, tmp_path
):
    overlong_line = "16 " + "省" * 51
    input_dir = write_files(
        tmp_path / "files",
        {"a.txt": f"11\r\n12 \n\n13 a, b ,c,d\nx1 a\n15\ta\n{overlong_line}"},
    )
    for _ in range(2):
        regions.load_region_codes(spark, str(input_dir), warehouse.output_dir)
    valid_rows = [(11, None, None, None), (12, "", None, None), (13, "a", " b ", "c,d")]
    assert rows(warehouse.read(regions.REGIONS)) == sorted(2 * valid_rows, key=repr)
    assert set(rows(warehouse.read(regions.REJECTED_LINES))) == {
        ("x1 a",),
        ("15\ta",),
        (overlong_line,),
    }


def test_dimension_sync_supports_large_number_of_rules(warehouse, shop):
    shard_rules = [
        {**rule(), "source_table": f"user_info_{number}"} for number in range(10_001)
    ]
    shop.deliver(
        "topic_config",
        *[insert("table_process_dim", MIDNIGHT_MS, **fields) for fields in shard_rules],
    )
    shop.deliver("topic_db", insert("user_info_10000", MIDNIGHT_MS, id=1, gender="F"))
    assert Dimensions(warehouse.run(start_dimension_sync)).get("dim_user", "1") == {
        "gender": "F"
    }
