"""Every query with reference SQL returns the same rows as running that SQL in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support.comparison import assert_same_rows, run_sql
from tests.support.together import run_cases
from tillsight.queries.index import QUERIES


def sql_of(name):
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_BY_DATA = {
    "odd": list(filter(sql_of, QUERIES)),
    "medium": [
        "clean_csv_exports",
        "rfm",
        "assign_segments",
        "table_shapes",
        "product_name_groups",
        "refresh_recommendations",
        "unanswered_requests",
        "win_back_list",
        "matched_cancellations",
        "price_elasticity",
        "recommendation_conversion",
        "recommendation_backtest",
    ],
    "empty": [
        "upsert_csv_exports",
        "quality_report",
        "monthly_revenue",
        "restate_monthly_revenue",
        "fit_scaler",
        "merge_rfm_increments",
        "segment_history",
        "lookup_recommendations",
        "recommendation_backtest",
        "stream_top_products",
        "matched_cancellations",
        "recommendation_conversion",
        "refresh_recommendations",
        "serve_full_assortment",
    ],
}
CASES = [(data, name) for data, names in QUERIES_BY_DATA.items() for name in names]


@pytest.fixture(scope="module")
def results(request, spark, odd_data, medium_data, empty_data):
    dirs = {"odd": odd_data, "medium": medium_data, "empty": empty_data}

    def run_query_and_sql(case):
        dataset, name = case
        return QUERIES[name](spark, dirs[dataset]).toArrow(), run_sql(
            sql_of(name), dirs[dataset]
        )

    return run_cases(request, run_query_and_sql)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(results, case):
    actual, expected = results[case].result()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name",
    [
        "clean_csv_exports",
        "upsert_csv_exports",
        "unusual_lines",
        "product_name_groups",
        "segment_top_products",
        "lookup_recommendations",
        "stream_recommendations",
    ],
)
def test_query_matches_reference_sql_without_broadcast(
    spark, odd_data, no_broadcasts, name
):
    assert_same_rows(QUERIES[name](spark, odd_data), run_sql(sql_of(name), odd_data))
