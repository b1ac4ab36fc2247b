"""Incremental co-occurrence counts for catalog products, from a stream of raw invoice lines.

Only a customer's first purchase of a product affects the counts. Each customer's purchased items
are kept in the state store, so a micro-batch reads only the state of its own buyers. It appends
`co_buyers` deltas to `pair_counts`, whose diagonal holds each item's buyer count.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.similarity import cosine
from tillsight.operators.catalog import Catalog
from tillsight.operators.cleaning import clean_lines
from tillsight.operators.similarity import matrix_entries
from tillsight.sources.published import PublishedTables
from tillsight.streaming.firsts import deduplicate_by_keys
from tillsight.streaming.runner import publish_batches


def track_shared_buyers(
    raw: DataFrame, catalog: Catalog, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain co-occurrence counts. The catalog is saved on the first run and then stays fixed."""
    tables = PublishedTables(raw.sparkSession, output)
    if "catalog" not in tables:
        tables.write("catalog", catalog.products)
        tables.commit()
    saved_catalog = Catalog.of(tables.read("catalog"))
    changes = _stream_basket_changes(
        saved_catalog.select(clean_lines(raw)).select("customer_id", "item")
    )
    return publish_batches(
        changes, partial(_update_pair_counts, size=saved_catalog.size), output, every
    )


def read_item_similarity(tables: PublishedTables) -> DataFrame:
    """Return buyer counts and cosine similarity for pairs of distinct products sharing a buyer."""
    counts = _sum_pair_counts(tables.read("pair_counts"))
    pairs = counts.filter("item < neighbor").withColumnRenamed("co_buyers", "shared")
    buyer_counts = F.broadcast(
        counts.filter("item = neighbor").select("item", "co_buyers")
    )
    for join_key in ("item", "neighbor"):
        pairs = pairs.join(buyer_counts.toDF(join_key, f"{join_key}_size"), join_key)
    scored_pairs = pairs.select(
        "item", "neighbor", "shared", "item_size", "neighbor_size", cosine()
    )
    with_descriptions = Catalog.of(tables.read("catalog")).describe(
        scored_pairs, "item", "neighbor"
    )
    return with_descriptions.toDF(
        "item_a", "item_b", "co_buyers", "buyers_a", "buyers_b", "similarity"
    )


def _stream_basket_changes(purchases: DataFrame) -> DataFrame:
    """Stream the union of first purchases (`item`) and each buyer's full item set (`owned`)."""
    customer_items = purchases.groupBy("customer_id").agg(
        F.collect_set("item").alias("owned")
    )
    return deduplicate_by_keys(purchases, purchases.columns).unionByName(
        customer_items, allowMissingColumns=True
    )


def _update_pair_counts(changes: DataFrame, tables: PublishedTables, size: int) -> None:
    customer_changes = changes.groupBy("customer_id").agg(
        F.collect_list("item").alias("new"), F.max("owned").alias("owned")
    )
    baskets = customer_changes.filter(F.size("new") > 0).selectExpr(
        "array_union(new, owned) AS items", "size(owned) - size(new) AS settled"
    )
    deltas = matrix_entries(
        baskets, size, lambda b: (b.shared > 0) & (b.item <= b.neighbor)
    )
    counts = deltas.selectExpr("item", "neighbor", "bigint(shared) AS co_buyers")
    tables.append("pair_counts", counts, fold=_sum_pair_counts)


def _sum_pair_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("item", "neighbor").agg(F.sum("co_buyers").alias("co_buyers"))
