"""Test operators against hand-computed results on the small gift shop dataset."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import samples
from tests.support.comparison import collect_sorted_rows
from tests.support.samples import line
from tillsight.operators import customers, sales, similarity
from tillsight.operators.catalog import Catalog, purchase_matrix
from tillsight.operators.cleaning import clean_lines
from tillsight.operators.histogram import histograms
from tillsight.operators.rfm import customer_features
from tillsight.operators.scaling import Scaler, standardize


def test_ranks_countries_by_line_count(gift_shop):
    ranking = collect_sorted_rows(sales.top_countries(gift_shop))
    assert ranking == [(1, "UK", 7), (2, "France", 3), (3, "Spain", 1)]


def test_ranks_products_by_units_sold(gift_shop):
    assert collect_sorted_rows(sales.top_products(gift_shop, 2)) == [
        (1, "MUG", 17),
        (2, "LAMP", 12),
    ]


def test_month_without_sales_has_zero_revenue(gift_shop):
    assert collect_sorted_rows(sales.monthly_revenue(gift_shop)) == [
        (date(2023, 1, 31), 53),
        (date(2023, 2, 28), 0),
        (date(2023, 3, 31), 270.5),
    ]


def test_rfm_features(gift_shop):
    assert collect_sorted_rows(customer_features(gift_shop)) == [
        ("101", 1, 2, 50),
        ("102", 38, 1, 28),
        ("103", 10, 1, 218),
        ("104", 1, 1, 5),
        ("105", 7, 1, Decimal("22.5")),
    ]


def test_recency_ignores_dst_transition(spark):
    lines = [
        line(customer_id="101", invoice_ts="2023-03-25 01:30"),
        line(customer_id="2", invoice_ts="2023-03-27 01:30"),
    ]
    features = customer_features(
        clean_lines(samples.make_dataframe(spark, "invoice_lines", lines))
    )
    assert collect_sorted_rows(features, "customer_id", "recency") == [
        ("101", 3),
        ("2", 1),
    ]


def test_scaler_uses_population_stddev(gift_shop):
    scaler = Scaler.fit(customer_features(gift_shop))
    assert list(scaler.means.values()) == pytest.approx([11.4, 1.2, 64.7])
    assert list(scaler.scales.values()) == pytest.approx([13.749182, 0.4, 77.985640])


def test_constant_feature_scales_to_exactly_zero(gift_shop):
    features = customer_features(gift_shop).withColumn(
        "monetary", F.lit(Decimal("0.1"))
    )
    assert set(collect_sorted_rows(standardize(features), "z_monetary")) == {(0,)}


def test_last_bin_includes_max_value(gift_shop):
    bins = customers.feature_histograms(customer_features(gift_shop))
    non_empty_bins = bins.filter("feature = 'recency' AND n_customers > 0")
    assert collect_sorted_rows(non_empty_bins, "bin", "n_customers") == [
        (0, 2),
        (4, 1),
        (7, 1),
        (29, 1),
    ]


def test_value_on_bin_edge_falls_in_upper_bin(spark):
    bins = histograms(spark.range(31), {"x": F.col("id") * Decimal("0.1")})
    assert [count for _, count in collect_sorted_rows(bins, "bin", "count")] == [
        1
    ] * 29 + [2]


def test_histogram_range_is_widened_for_constant_column(spark):
    bins = collect_sorted_rows(
        histograms(spark.range(2), {"x": F.lit(5)}), "lo", "hi", "count"
    )
    assert (bins[0][0], bins[-1][1], bins[15][2]) == (4.5, 5.5, 2)


def test_purchase_matrix_contains_mean_quantities(gift_shop):
    catalog = Catalog.most_popular(gift_shop)
    entries = catalog.describe(purchase_matrix(gift_shop, catalog), "item")
    assert ("MUG", "102", 4.0, 2) in collect_sorted_rows(entries)


def test_recommendations_are_padded_with_zero_similarity_items_in_name_order(gift_shop):
    recommendations = similarity.build_recommender(gift_shop).lists.filter(
        "item IN ('MUG', 'CAFÉ SIGN')"
    )
    assert collect_sorted_rows(recommendations) == [
        ("CAFÉ SIGN", 1, "FRAME", 0),
        ("CAFÉ SIGN", 2, "LAMP", 0),
        ("CAFÉ SIGN", 3, "MUG", 0),
        ("MUG", 1, "LAMP", 3 / math.sqrt(12)),
        ("MUG", 2, "FRAME", 2 / math.sqrt(8)),
        ("MUG", 3, "CAFÉ SIGN", 0),
    ]


@pytest.mark.parametrize(
    ("product", "neighbors"),
    [("LAMP", ["MUG", "FRAME"]), ("lamp", []), ("CAFÉ SIGN", [])],
)
def test_similar_items_requires_exact_catalog_match(gift_shop, product, neighbors):
    actual = similarity.similar_items(
        gift_shop, Catalog.most_popular(gift_shop, 3), product
    )
    assert collect_sorted_rows(actual, "rank", "neighbor") == list(
        enumerate(neighbors, start=1)
    )
