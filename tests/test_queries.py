"""Compare each query with its reference SQL, where one exists, on the sample and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_equals_sql
from tests.odd_shop import EdgeCaseShop
from tests.shop import Shop
from tillhouse.plans.expected import SQL_FILES, build_expected_sql
from tillhouse.plans.index import find_queries

QUERIES = find_queries()
EXACT_QUERIES = [name for name in QUERIES if name in SQL_FILES]


@pytest.fixture(scope="module", params=["sample shop", "odd shop"])
def data_dir(request, test_data, tmp_path_factory):
    if request.param == "sample shop":
        return test_data / "sf0.01"
    shop = Shop(tmp_path_factory.mktemp("odd"))
    for topic, messages in EdgeCaseShop(seed=1).topics.items():
        shop.deliver_rows(topic, messages)
    return shop.folder


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. Queries run concurrently because one small query leaves most cores idle."""
    selected_names = {
        item.callspec.params.get("name")
        for item in request.session.items
        if hasattr(item, "callspec")
    }
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda query: query(spark.newSession(), str(data_dir)).toArrow(),
            QUERIES[name],
        )
        for name in EXACT_QUERIES
        if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(name, results, data_dir):
    result = results[name].result()
    assert result.num_rows > 0
    assert_equals_sql(result, build_expected_sql(name), data_dir)
