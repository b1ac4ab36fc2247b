"""Product similarity and recommendation queries.

Unless stated otherwise, queries are limited to the catalog: the top 2000 products by line count.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.money import cast_to_double
from tillsight.jobs import list_refresh, serving, training
from tillsight.operators import assortment, catalog, recommending, similarity
from tillsight.operators.catalog import Catalog
from tillsight.operators.conversion import conversion_rates
from tillsight.operators.factors import latent_recommendations
from tillsight.operators.profiles import AT_RISK
from tillsight.operators.segment_reports import members
from tillsight.plans.concurrency import run_concurrently
from tillsight.plans.scratch import scratch_folder
from tillsight.queries.inputs import is_new_load, read_lines, read_scored_customers
from tillsight.sources.tables import read_table, table_path


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog products with popularity rank, name rank, and line and buyer counts."""
    return catalog.product_catalog(read_lines(spark, data_dir))


def item_customer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean quantity per line for each product-customer pair with a purchase."""
    lines, products = _load_lines_and_catalog(spark, data_dir)
    interactions = catalog.purchase_matrix(lines, products)
    return products.describe(interactions, "item").withColumnRenamed(
        "item", "description"
    )


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared buyers and cosine of every two products that have a buyer in common."""
    return similarity.item_similarity(*_load_lines_and_catalog(spark, data_dir))


def similar_items(
    spark: SparkSession, data_dir: str, product: str | None = None
) -> DataFrame:
    """Return the five nearest neighbors of `product` (default: first catalog product by name)."""
    return similarity.similar_items(*_load_lines_and_catalog(spark, data_dir), product)


def similarity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense similarity matrix of the 20 most popular products."""
    return similarity.similarity_grid(read_lines(spark, data_dir))


def build_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's five most similar others by shared buyers, as saved for serving."""
    output_dir = scratch_folder(spark, "recommendations")
    tables = training.build_recommendations(read_lines(spark, data_dir), output_dir)
    return tables.read("recommendations")


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new loads into saved recommendations and return the rows whose neighbor changed."""
    lines = read_lines(spark, data_dir)
    output_dir = scratch_folder(spark, "recommendations")
    list_refresh.refresh_recommendations(lines.filter(~is_new_load()), output_dir)
    changes = list_refresh.refresh_recommendations(
        lines.filter(is_new_load()), output_dir
    )
    return changes.filter("NOT (old_neighbor <=> new_neighbor)")


def lookup_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up saved recommendations for each request, flagging empty or unknown product names."""
    return _serve_product_requests(spark, data_dir).drop("similarity")


def serve_full_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve product requests from saved top-10 recommendations covering every product sold."""
    return _serve_product_requests(spark, data_dir, list_length=10, catalog_size=None)


def recommendation_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impressions and conversions per recommendation, with a 7-day attribution window."""
    requests = read_table(spark, data_dir, "product_requests")
    request_customers = read_table(spark, data_dir, "request_customers")
    return conversion_rates(requests, request_customers, read_lines(spark, data_dir))


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify requested products with no recommendations as low-volume, misspelled or unknown."""
    requests = read_table(spark, data_dir, "product_requests")
    return recommending.unanswered_requests(
        requests, *_load_lines_and_catalog(spark, data_dir)
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count list appearances and impressions per product to find those never recommended."""
    requests = read_table(spark, data_dir, "product_requests")
    recommender = similarity.build_recommender(read_lines(spark, data_dir))
    return recommending.product_exposure(requests, recommender)


def jaccard_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank recommendations by Jaccard similarity of buyers and include their cosine rank."""
    return similarity.jaccard_lists(*_load_lines_and_catalog(spark, data_dir))


def quantity_weighted_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build recommendations, weighting each product-customer pair by mean quantity per line."""
    return similarity.quantity_weighted_lists(*_load_lines_and_catalog(spark, data_dir))


def segment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build recommendations for each deployed segment from its own customers' purchases."""
    lines, products, scored = _load_lines_catalog_and_customers(spark, data_dir)
    return similarity.segment_lists(lines, products, members(scored))


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five unpurchased products per customer by similarity to past purchases."""
    return recommending.customer_recommendations(
        *_load_lines_and_catalog(spark, data_dir)
    )


def win_back_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank at-risk customers by past spend, with their top product and a recommended offer."""
    lines, products, scored = _load_lines_catalog_and_customers(spark, data_dir)
    at_risk = scored.filter(F.col("segment") == AT_RISK)
    return cast_to_double(
        recommending.win_back_offers(lines, products, at_risk), "monetary"
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families: connected components of the mutual recommendation graph."""
    return recommending.product_families(*_load_lines_and_catalog(spark, data_dir))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recommender and popularity baseline hit rates on a holdout of the last 90 days."""
    return recommending.backtest(read_lines(spark, data_dir))


def latent_factor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per customer by latent factors; evaluate on the last 90 days."""
    return latent_recommendations(read_lines(spark, data_dir))


def recommendations_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact top-5 recommendations for every product sold, including non-catalog ones."""
    return assortment.all_product_lists(read_lines(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confidence and lift for product pairs sharing at least 3 baskets, catalog or not."""
    return assortment.bought_together(read_lines(spark, data_dir))


def approx_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with cosine similarity >= 0.3 and >= 5 buyers each, catalog or not."""
    return assortment.similar_pairs(read_lines(spark, data_dir))


def _serve_product_requests(
    spark: SparkSession, data_dir: str, **sizes: int | None
) -> DataFrame:
    model_dir = scratch_folder(spark, "recommendations")
    training.build_recommendations(read_lines(spark, data_dir), model_dir, **sizes)
    requests_path = table_path(data_dir, "product_requests")
    output_dir = scratch_folder(spark, "product-answers")
    return serving.look_up_products(spark, model_dir, requests_path, output_dir).read(
        "product_answers"
    )


def _load_lines_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Catalog]:
    lines = read_lines(spark, data_dir)
    return lines, Catalog.most_popular(lines)


def _load_lines_catalog_and_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Catalog, DataFrame]:
    tasks = [
        partial(loader, spark, data_dir)
        for loader in (_load_lines_and_catalog, read_scored_customers)
    ]
    (lines, products), scored = run_concurrently(spark, tasks)
    return lines, products, scored
