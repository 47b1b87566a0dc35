import pytest

from tests.compare import rows, run_sql
from tests.shop import MIDNIGHT_MS, insert, make_page_view, write_files
from tillhouse.plans.expected import build_expected_sql
from tillhouse.plans.reports import orders, text, traffic


def test_unpivot_optionally_keeps_null_amounts(spark, shop):
    shop.deliver(
        "topic_db",
        insert(
            "order_info",
            MIDNIGHT_MS,
            id=1,
            total_amount="0.00",
            coupon_reduce_amount="n/a",
        ),
    )
    assert orders.order_amounts_unpivot(spark, str(shop.folder)).count() == 1
    assert (
        orders.order_amounts_unpivot(spark, str(shop.folder), keep_nulls=True).count()
        == 4
    )


@pytest.mark.parametrize(
    ("window_ms", "tolerance_ms", "late"),
    [(10_000, 1000, 1), (10_000, 1001, 0), (20_000, 1000, 0)],
)
def test_lateness_depends_on_window_length_and_tolerance(
    spark, shop, window_ms, tolerance_ms, late
):
    shop.deliver(
        "topic_log", make_page_view(MIDNIGHT_MS + 11_000), make_page_view(MIDNIGHT_MS)
    )
    windows_df = traffic.late_page_views(
        spark, str(shop.folder), window_ms, tolerance_ms
    )
    assert rows(windows_df, "sum(late_ct)", "max(max_lag_ms)") == [(late, 11_000)]


def test_rolling_visitor_estimates_are_close_to_exact_counts(spark, test_data):
    _, exact_counts = run_sql(
        build_expected_sql("rolling_visitors"), test_data / "sf0.1"
    )
    estimates = {
        row[:3]: row[3:]
        for row in rows(
            traffic.rolling_visitors_approx(spark, str(test_data / "sf0.1"))
        )
    }
    assert estimates == {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2) for row in exact_counts
    }


def test_count_words_reads_directories_recursively(spark, tmp_path):
    write_files(
        tmp_path, {"a.txt": "Tea tea\r\ntea,  　 a\tb", "deep/b.log": "tea\rTea\n"}
    )
    assert rows(text.count_words(spark, str(tmp_path))) == [
        ("Tea", 2),
        ("a\tb", 1),
        ("tea", 2),
        ("tea,", 1),
    ]
