"""The product catalog: the most popular products, for which recommendations are generated."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.sales import line_counts
from tillsight.plans.ranking import top_ranked
from tillsight.plans.scratch import materialize

CATALOG_SIZE = 2000
# The catalog is broadcast, and tasks hold its item-item matrix in memory: 200 MB at this size.
MAX_CATALOG_SIZE = 5000


@dataclass(frozen=True)
class Catalog:
    """A table of `size` products with `description`, `popularity_rank`, `name_rank` and `n_lines`.

    Jobs identify products by a zero-based integer `item` id, assigned in name order. Integers are
    cheap to shuffle, and breaking ties by id is equivalent to breaking them by name.
    """

    products: DataFrame
    size: int

    def __post_init__(self) -> None:
        if self.size > MAX_CATALOG_SIZE:
            raise ValueError(
                f"a catalog holds at most {MAX_CATALOG_SIZE} products; "
                "tillsight.operators.assortment handles any number"
            )

    @classmethod
    def of(cls, products: DataFrame) -> Catalog:
        """Create a catalog from a stored or materialized products table."""
        return cls(products, products.count())

    @classmethod
    def most_popular(cls, lines: DataFrame, size: int = CATALOG_SIZE) -> Catalog:
        """Build a catalog of the top `size` products by line count, breaking ties by name."""
        return cls.from_counts(line_counts(lines, "description"), size)

    @classmethod
    def from_counts(cls, counts: DataFrame, size: int = CATALOG_SIZE) -> Catalog:
        """Build a catalog like `most_popular`, from precomputed `n_lines` per `description`."""
        top_products = top_ranked(counts, popularity_order(), size, "popularity_rank")
        name_rank = F.row_number().over(Window.orderBy("description")).cast("long")
        products = materialize(
            top_products.select(
                "description",
                "popularity_rank",
                name_rank.alias("name_rank"),
                "n_lines",
            )
        )
        return cls.of(products)

    def numbered(self) -> DataFrame:
        """Return the products with their `item` id."""
        return self.products.selectExpr("*", "int(name_rank - 1) AS item")

    def select(self, lines: DataFrame, how: str = "inner") -> DataFrame:
        """Filter lines to catalog products and add `item`. `how="left"` keeps unmatched lines."""
        return lines.join(F.broadcast(self._names()), "description", how)

    def baskets(
        self, lines: DataFrame, keys: Sequence[str] = ("customer_id",)
    ) -> DataFrame:
        """Collect the distinct `items` per key: at most `size`, regardless of the line count."""
        return (
            self.select(lines).groupBy(*keys).agg(F.collect_set("item").alias("items"))
        )

    def describe(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the item ids in `columns` with their descriptions, preserving nulls."""
        column_order = df.columns
        for column in columns:
            joined = df.join(
                F.broadcast(self._names().toDF("_name", column)), column, "left"
            )
            df = joined.drop(column).withColumnRenamed("_name", column)
        return df.selectExpr(*column_order)

    def with_buyers(self, buyer_counts: DataFrame) -> DataFrame:
        """Add `n_buyers` to the products by joining a table of `item` and `n_buyers`."""
        joined = buyer_counts.join(F.broadcast(self.numbered()), "item")
        return joined.select(*self.products.columns, "n_buyers")

    def _names(self) -> DataFrame:
        return self.numbered().selectExpr("description", "item")


def popularity_order() -> list[Column]:
    """Return the sort order for catalog selection: line count descending, then description."""
    return [F.desc("n_lines"), F.col("description")]


def product_catalog(lines: DataFrame, size: int = CATALOG_SIZE) -> DataFrame:
    """Return the catalog with each product's distinct buyer count."""
    catalog = Catalog.most_popular(lines, size)
    n_buyers = F.count_distinct("customer_id").alias("n_buyers")
    return catalog.with_buyers(catalog.select(lines).groupBy("item").agg(n_buyers))


def purchase_matrix(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Build the sparse item-by-customer matrix of mean quantity per line and line count."""
    grouped = catalog.select(lines).groupBy("item", "customer_id")
    return grouped.agg(
        F.avg("quantity").alias("avg_quantity"), F.count("*").alias("n_lines")
    )
