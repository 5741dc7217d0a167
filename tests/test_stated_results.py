"""Compare each query that has reference SQL with that SQL's result on every dataset."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.stated_results import EXPECTED_RESULT_SQL
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Run the selected cases in a thread pool, since a single case leaves most cores idle."""

    def run_query(query, dataset_name):
        result_df = query(spark.newSession(), datasets[dataset_name])
        return result_df.columns, result_df.collect()

    cases = [
        (item.callspec.params["query"], item.callspec.params["data_dir"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED_RESULT_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, results, data_dir, query):
    columns, rows = results[query, request.node.callspec.params["data_dir"]].result()
    expected_columns, expected_rows = run_sql(data_dir, EXPECTED_RESULT_SQL[query])
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
