"""Recommendation serving, personalized offers, product families and backtesting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.text import normalize_name
from tillsight.operators.catalog import CATALOG_SIZE, Catalog
from tillsight.operators.cleaning import filter_not_null
from tillsight.operators.rfm import holdout_cutoff
from tillsight.operators.similarity import (
    LIST_LENGTH,
    Recommender,
    cosine_lists_by_item_id,
)
from tillsight.plans.components import connected_components
from tillsight.plans.joins import lookup_join
from tillsight.plans.ranking import top_per_group, with_row_index
from tillsight.plans.scratch import materialize
from tillsight.plans.tasks import repartition_by_keys

HOLDOUT_DAYS = 90


def serve_recommendations(requests: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Join batch or streaming requests to their recommendations on `item` and add `status`.

    A request with no recommendations gets a single row with rank 0. Recommendations are broadcast
    if small enough; otherwise requests for hot keys are spread across tasks to mitigate skew.
    """
    status = (
        F.when(F.isnull("item") | (F.col("item") == ""), "empty_request")
        .when(F.isnull("rank"), "not_found")
        .otherwise("ok")
    )
    responses = lookup_join(
        requests, recommendations.filter(F.col("item") != ""), "item", "left"
    )
    return responses.select(
        "request_id",
        F.coalesce("rank", F.lit(0)).alias("rank"),
        *(column for column in requests.columns if column != "request_id"),
        status.alias("status"),
        *recommendations.drop("item", "rank").columns,
    )


def diff_recommendations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the `insert`, `update` and `delete` changes from `old` to `new` recommendations."""
    before = old.toDF("item", "rank", "old_neighbor", "old_similarity")
    after = new.toDF("item", "rank", "new_neighbor", "new_similarity")
    change_type = (
        F.when(F.isnull("old_neighbor"), "insert")
        .when(F.isnull("new_neighbor"), "delete")
        .otherwise("update")
    )
    return (
        before.join(after, ["item", "rank"], "full")
        .filter(
            "NOT (old_neighbor <=> new_neighbor AND old_similarity <=> new_similarity)"
        )
        .withColumn("change", change_type)
        .select(
            "item", "rank", "change", "old_neighbor", "new_neighbor", "new_similarity"
        )
    )


def product_exposure(requests: DataFrame, recommender: Recommender) -> DataFrame:
    """Count the lists that contain each catalog product and the requests it is shown for."""
    recommendations = recommender.lists.select("item", "neighbor")
    request_counts = (
        requests.filter(F.col("item") != "")
        .join(F.broadcast(recommendations), "item", "left_semi")
        .groupBy("item")
        .agg(F.count_distinct("request_id").alias("n_requests"))
    )
    exposure = (
        recommendations.join(request_counts, "item", "left")
        .groupBy(F.col("neighbor").alias("description"))
        .agg(F.count("*").alias("n_lists"), F.sum("n_requests").alias("n_shown"))
    )
    products = recommender.catalog.select("description", "popularity_rank")
    return products.join(exposure, "description", "left").fillna(0)


def unanswered_requests(
    requests: DataFrame, lines: DataFrame, catalog: Catalog
) -> DataFrame:
    """Report requested items with no recommendations, the likely cause and a suggested spelling."""
    catalog_items = catalog.products.withColumnRenamed("description", "item")
    # Lists are padded with zero-similarity products, so only a single-product catalog has none.
    covered_items = F.broadcast(catalog_items.filter(F.lit(catalog.size > 1)))
    unmatched = (
        requests.filter(F.col("item") != "")
        .join(covered_items, "item", "left_anti")
        .groupBy("item")
        .agg(
            F.count_distinct("request_id").alias("n_requests"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    suggestions = (
        catalog_items.withColumn("spelling", normalize_name("item"))
        .groupBy("spelling")
        .agg(F.min_by("item", "popularity_rank").alias("suggestion"))
    )
    sold_items = lines.select(
        F.col("description").alias("item"), F.lit(True).alias("sold")
    ).distinct()
    reason = (
        F.when(F.col("sold"), "sold_without_list")
        .when(F.isnotnull("suggestion"), "misspelled")
        .otherwise("unknown")
    )
    return (
        unmatched.join(sold_items, "item", "left")
        .withColumn("spelling", normalize_name("item"))
        .join(F.broadcast(suggestions), "spelling", "left")
        .select(*unmatched.columns, "suggestion", reason.alias("reason"))
    )


def customer_recommendations(
    lines: DataFrame, catalog: Catalog, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the top `n` unpurchased neighbors of each customer's items by summed similarity."""
    baskets = materialize(catalog.baskets(lines))
    neighbors = cosine_lists_by_item_id(baskets, catalog, with_zeros=False)
    # Decimal sums are exact, so ties do not depend on the order of addition.
    weights = neighbors.select(
        "item", "neighbor", F.col("similarity").cast("decimal(7,6)").alias("vote")
    )
    # Repartition baskets before exploding to avoid shuffling five candidates per item.
    candidates = (
        repartition_by_keys(baskets, "customer_id")
        .withColumn("item", F.explode("items"))
        .join(F.broadcast(weights), "item")
        .filter(~F.array_contains("items", F.col("neighbor").cast("int")))
        .groupBy("customer_id", F.col("neighbor").alias("description"))
        .agg(
            F.sum("vote").cast("double").alias("score"), F.count("*").alias("n_sources")
        )
    )
    ranked = top_per_group(
        candidates, ["customer_id"], [F.desc("score"), "description"], n
    )
    recommendations = ranked.select(
        "customer_id", "rank", "description", "score", "n_sources"
    )
    return catalog.describe(recommendations, "description")


def win_back_offers(
    lines: DataFrame, catalog: Catalog, customers: DataFrame
) -> DataFrame:
    """Rank `customers` by past spend and add a `favourite` and a related, unpurchased `offer`."""
    by_customer_item = catalog.select(lines).groupBy("customer_id", "item")
    units = by_customer_item.agg(F.sum("quantity").alias("units"))
    baskets = materialize(
        units.groupBy("customer_id").agg(
            F.min_by("item", F.struct(-F.col("units"), "item")).alias("item"),
            F.collect_list("item").alias("items"),
        )
    )
    neighbors = _collect_ranked_neighbors(
        cosine_lists_by_item_id(baskets, catalog, with_zeros=False)
    )
    offers = baskets.join(F.broadcast(neighbors), "item", "left").select(
        "customer_id",
        F.col("item").alias("favourite"),
        F.get(F.array_except("neighbors", "items"), 0).alias("offer"),
    )
    ranked = with_row_index(
        customers.select("customer_id", "recency", "monetary"),
        [F.desc("monetary"), "customer_id"],
    ).select(
        "customer_id", (F.col("position") + 1).alias("priority"), "recency", "monetary"
    )
    return catalog.describe(
        ranked.join(offers, "customer_id", "left"), "favourite", "offer"
    )


def _collect_ranked_neighbors(neighbors: DataFrame) -> DataFrame:
    ranked = F.sort_array(F.collect_list(F.struct("rank", "neighbor")))
    return neighbors.groupBy("item").agg(
        ranked["neighbor"].cast("array<int>").alias("neighbors")
    )


def product_families(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Group catalog products into connected components of the mutual recommendation graph."""
    neighbors = cosine_lists_by_item_id(
        catalog.baskets(lines), catalog, with_zeros=False
    )
    edge_keys = F.least("item", "neighbor").alias("a"), F.greatest(
        "item", "neighbor"
    ).alias("b")
    edges = materialize(neighbors.groupBy(*edge_keys).count().filter("count = 2"))
    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("item")).groupBy("item").count()
    )
    members = (
        catalog.numbered()
        .join(connected_components(edges).toDF("item", "family"), "item", "left")
        .join(degrees, "item", "left")
        .withColumn("family", F.coalesce("family", "item"))
    )
    families = members.select(
        "description",
        "family",
        F.count("*").over(Window.partitionBy("family")).alias("family_size"),
        F.coalesce("count", F.lit(0)).alias("n_links"),
    )
    return catalog.describe(families, "family")


def backtest(
    lines: DataFrame,
    holdout_days: int = HOLDOUT_DAYS,
    catalog_size: int = CATALOG_SIZE,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Compute hit rate at `k`: how often an item's holdout basket has a top-`k` recommendation.

    Compares lists built before the holdout period (`similar`) with best sellers (`popular`).
    """
    cutoff = holdout_cutoff(lines, holdout_days)
    train = lines.filter(F.col("invoice_ts") <= cutoff)
    catalog = Catalog.most_popular(train, catalog_size)
    best_sellers = [
        row.item for row in catalog.numbered().orderBy("popularity_rank").take(n + 1)
    ]
    neighbors = _collect_ranked_neighbors(
        cosine_lists_by_item_id(catalog.baskets(train), catalog, n)
    )
    recommendations = {
        "similar": F.col("neighbors"),
        "popular": F.array_except(
            F.lit(best_sellers).cast("array<int>"), F.array("item")
        ),
    }

    holdout = filter_not_null(lines, "invoice_no", "description").filter(
        F.col("invoice_ts") > cutoff
    )
    baskets = (
        catalog.select(holdout, "left")
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.collect_set("item").alias("items"),
            (F.min("description") < F.max("description")).alias("is_mixed"),
        )
    )
    test_cases = baskets.filter("is_mixed").withColumn("item", F.explode("items"))
    first_hits = test_cases.join(F.broadcast(neighbors), "item", "left").select(
        *(
            _first_hit_rank(items).alias(method)
            for method, items in recommendations.items()
        )
    )
    return _hit_rates(first_hits, n)


def _first_hit_rank(recommendations: Column) -> Column:
    """Return the rank of the first recommendation found in the basket's `items`, or 0 if none."""
    is_in_basket = F.transform(
        recommendations, lambda item: F.array_contains("items", item)
    )
    return F.array_position(is_in_basket, True)


def _hit_rates(first_hits: DataFrame, n: int) -> DataFrame:
    """Aggregate ranks (one row per case, one column per method) into hit rates by method and `k`."""
    aggregates = [
        F.struct(
            F.lit(method).alias("method"),
            F.lit(k).cast("long").alias("k"),
            F.count("*").alias("n_cases"),
            F.count_if(F.col(method).between(1, k)).alias("n_hits"),
        )
        for method in first_hits.columns
        for k in range(1, n + 1)
    ]
    hit_counts = first_hits.agg(F.array(*aggregates).alias("results")).select(
        F.inline("results")
    )
    return hit_counts.withColumn("hit_rate", F.try_divide("n_hits", "n_cases"))
