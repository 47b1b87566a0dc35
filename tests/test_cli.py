from tests.compare import rows
from tests.shop import MIDNIGHT_MS, insert, write_files
from tillhouse.cli import main
from tillhouse.plans.dws.trade import CART_USERS


def test_list_prints_jobs_and_queries(capsys):
    main(["list"])
    assert {"order-lines", "warehouse_daily_run"} <= set(
        capsys.readouterr().out.split()
    )


def test_run_executes_jobs_in_dependency_order(warehouse, shop):
    shop.deliver("topic_db", insert("cart_info", MIDNIGHT_MS, id=1, user_id=3))
    path_args = [
        "--input",
        str(shop.folder),
        "--output",
        warehouse.output_dir,
        "--progress",
        warehouse.progress_dir,
    ]
    main(["run", "cart-windows", "cart-additions", *path_args])
    assert rows(warehouse.read(CART_USERS.spec), "stt", "cart_add_uu_ct") == [
        ("2025-06-01 00:00:00", 1)
    ]


def test_sql_queries_loaded_word_list(warehouse, tmp_path, capsys):
    word_list_dir = write_files(tmp_path / "lists", {"a.txt": "zorp"})
    main(["load", "words", str(word_list_dir), "--output", warehouse.output_dir])
    main(
        [
            "sql",
            "SELECT upper(word) FROM banned_words",
            "--output",
            f"{warehouse.output_dir}/",
        ]
    )
    assert "ZORP" in capsys.readouterr().out


def test_count_words_writes_counts(spark, tmp_path):
    input_dir = write_files(tmp_path / "texts", {"a.txt": "tea tea"})
    main(["count-words", str(input_dir), "--output", str(tmp_path / "counts")])
    assert rows(spark.read.parquet(str(tmp_path / "counts"))) == [("tea", 2)]


def test_query_writes_result(spark, shop, tmp_path):
    main(
        [
            "query",
            "category_chain",
            "--input",
            str(shop.folder),
            "--output",
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )
    assert spark.read.csv(str(tmp_path / "out"), header=True).count() == 5
