"""Full-catalog co-occurrence counts are exact regardless of the head, tail and hub split."""

import itertools

import pytest

from tests.support import samples
from tests.support.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.samples import line
from tests.support.together import run_cases
from tillsight.operators import assortment
from tillsight.operators.overlaps import OverlapSettings
from tillsight.operators.similarity import build_recommender
from tillsight.queries import products, products_sql
from tillsight.queries.inputs import read_lines

OVERLAP_SETTINGS = {
    "no hubs": OverlapSettings(head_size=10, hub_pairs=10**9),
    "some hubs": OverlapSettings(head_size=30, hub_pairs=20),
    "as many hubs as possible": OverlapSettings(head_size=3, hub_pairs=0),
}
RESULTS = {
    "lists": (assortment.all_product_lists, products_sql.RECOMMENDATIONS_ALL_PRODUCTS),
    "baskets": (assortment.bought_together, products_sql.BOUGHT_TOGETHER),
    "pairs": (assortment.similar_pairs, products_sql.APPROX_SIMILAR_PAIRS),
}


@pytest.fixture(scope="module")
def wholesale_data(tmp_path_factory):
    """Write the edge-case invoice lines plus overlapping orders for wholesale-only products."""
    wholesale_lines = [
        line(customer_id=f"90{wholesaler}", description=f"BULK {product}")
        for wholesaler in range(7)
        for product in range(128)
        if product >> wholesaler & 1
    ]
    tables = {
        "invoice_lines": samples.edge_case_tables()["invoice_lines"] + wholesale_lines
    }
    return samples.write_data_dir(tmp_path_factory.mktemp("wholesale"), tables)


@pytest.fixture(scope="module")
def found(request, spark, wholesale_data):
    def run_case(case):
        result_key, settings_key = case
        operator, _ = RESULTS[result_key]
        return operator(
            read_lines(spark, wholesale_data), settings=OVERLAP_SETTINGS[settings_key]
        ).toArrow()

    return run_cases(request, run_case)


@pytest.mark.parametrize(
    "case", list(itertools.product(RESULTS, OVERLAP_SETTINGS)), ids="-".join
)
def test_results_match_reference_sql_for_all_overlap_settings(
    found, wholesale_data, case
):
    _, sql = RESULTS[case[0]]
    assert_same_rows(found[case].result(), run_sql(sql, wholesale_data))


def test_approx_similar_pairs_matches_exact_result(spark, small_data):
    expected = run_sql(products_sql.APPROX_SIMILAR_PAIRS, small_data)
    assert_same_rows(products.approx_similar_pairs(spark, small_data), expected)


def test_avoids_pair_explosion_when_customer_buys_all_products(spark):
    n_products = 100_000
    ids_df = spark.range(n_products)
    lines_df = ids_df.selectExpr("'7' AS customer_id", "lpad(id, 6, 0) AS description")
    lists_df = assortment.all_product_lists(
        lines_df, settings=OverlapSettings(head_size=100)
    )
    neighbor_counts = dict(
        collect_sorted_rows(
            lists_df.filter("similarity = 1").groupBy("neighbor").count()
        )
    )
    assert neighbor_counts == {f"00000{n}": n_products - 1 for n in range(5)} | {
        "000005": 5
    }


def test_two_customers_buying_all_products_yield_no_similar_pairs(spark):
    buyer_expr = (
        "explode(concat(array(-1L, -2L), sequence(5 * id, 5 * id + 4))) AS buyer"
    )
    lines_df = spark.range(60_000).selectExpr("string(id) AS description", buyer_expr)
    lines_df = lines_df.selectExpr("description", "string(buyer) AS customer_id")
    assert assortment.similar_pairs(
        lines_df, settings=OverlapSettings(head_size=100)
    ).isEmpty()


def test_avoids_pair_explosion_with_many_large_baskets(spark):
    lines_df = spark.range(200 * 1000).selectExpr(
        "string(id % 200) AS customer_id",
        "'1' AS invoice_no",
        "string(id) AS description",
    )
    settings = OverlapSettings(head_size=100)
    lists_df = assortment.all_product_lists(lines_df, settings=settings)
    assert (
        lists_df.filter("similarity = 1 AND item % 200 = neighbor % 200").count()
        == 5 * 200 * 1000
    )
    assert assortment.bought_together(lines_df, settings=settings).isEmpty()


def test_large_catalog_fallback_matches_matrix_recommender(
    spark, odd_data, monkeypatch
):
    lines_df = read_lines(spark, odd_data)
    monkeypatch.setattr(assortment, "MAX_CATALOG_SIZE", 10)
    actual = assortment.sized_recommender(lines_df, 40, 7)
    expected = build_recommender(lines_df, 40, 7)
    assert_same_rows(actual.lists, expected.lists)
    assert_same_rows(actual.catalog, expected.catalog)
