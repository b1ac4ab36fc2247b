"""Data quality checks: null counts, duplicates, outliers and rows dropped by cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import month_end
from tillsight.functions.money import line_amount
from tillsight.operators.catalog import CATALOG_SIZE, Catalog
from tillsight.operators.cleaning import (
    clean_lines,
    cleaning_outcome,
    has_malformed_customer_id,
    filter_not_null,
    is_cancellation,
    is_purchase,
)
from tillsight.plans.components import connected_components
from tillsight.plans.grouping import find_duplicate_groups
from tillsight.plans.joins import lookup_join
from tillsight.plans.ranking import order_statistics
from tillsight.plans.scratch import materialize
from tillsight.schemas import SOURCE_COLUMNS


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column's position, data type, and null and non-null counts in a single scan."""
    dtypes = dict(df.dtypes)
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).cast("long").alias("column_no"),
            F.lit(dtypes[name]).alias("data_type"),
            F.count(name).alias("n_non_null"),
            (F.count("*") - F.count(name)).alias("n_null"),
        )
        for position, name in enumerate(columns, start=1)
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def quality_report(raw: DataFrame) -> DataFrame:
    """Count the raw lines that fail each quality check. Checks are evaluated independently."""
    checks = {
        "all_rows": F.lit(True),
        "any_missing": F.greatest(*map(F.isnull, SOURCE_COLUMNS)),
        "missing_customer": F.isnull("customer_id"),
        "unreadable_customer": has_malformed_customer_id(),
        "cancelled": is_cancellation(),
        "non_positive_quantity": F.col("quantity") <= 0,
        "non_positive_price": F.col("unit_price") <= 0,
    }
    failure_counts = raw.agg(
        *(F.count_if(check).alias(name) for name, check in checks.items())
    )
    duplicates = find_duplicate_groups(
        raw.select(*SOURCE_COLUMNS), list(SOURCE_COLUMNS)
    )
    duplicate_count = duplicates.selectExpr(
        "'duplicate'", "coalesce(sum(n_copies - 1), 0)"
    )
    return failure_counts.unpivot([], list(checks), "check_name", "n_rows").union(
        duplicate_count
    )


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Return duplicated lines with their counts and first and last load timestamps."""
    return find_duplicate_groups(
        raw.select(*SOURCE_COLUMNS, "loaded_at"),
        list(SOURCE_COLUMNS),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Aggregate line counts and signed amounts by load month and cleaning outcome."""
    return raw.groupBy(
        month_end("loaded_at").alias("load_month_end"),
        cleaning_outcome().alias("outcome"),
    ).agg(
        F.count("*").alias("n_lines"),
        F.coalesce(F.sum(line_amount()).cast("double"), F.lit(0.0)).alias("amount"),
    )


def table_shapes(raw: DataFrame, catalog_size: int = CATALOG_SIZE) -> DataFrame:
    """Return the shapes of the raw and clean tables and the interaction and similarity matrices."""
    lines = clean_lines(raw)
    catalog = Catalog.most_popular(lines, catalog_size)
    n_customers = catalog.select(lines).agg(F.count_distinct("customer_id")).scalar()
    shapes = {
        "raw": (F.col("raw"), len(SOURCE_COLUMNS)),
        "clean": (F.col("clean"), len(SOURCE_COLUMNS)),
        "interactions": (catalog.size, n_customers),
        "similarity": (catalog.size, catalog.size),
    }
    stages = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(n_rows).cast("long").alias("n_rows"),
            F.lit(n_cols).cast("long").alias("n_cols"),
        )
        for stage, (n_rows, n_cols) in shapes.items()
    ]
    counts = raw.agg(
        F.count("*").alias("raw"), F.count_if(is_purchase()).alias("clean")
    )
    return counts.select(F.array(*stages).alias("stages")).select(F.inline("stages"))


def unusual_lines(
    lines: DataFrame, quantity_factor: int = 50, price_factor: int = 10
) -> DataFrame:
    """Find outliers whose quantity or price exceeds a multiple of the product's exact median."""
    lines = filter_not_null(lines, "description").select(
        "invoice_no",
        "customer_id",
        "description",
        "invoice_ts",
        "quantity",
        "unit_price",
    )

    def build_threshold(measure: str, factor: int) -> Column:
        # Truncating to the measure's type gives the same comparison results at a lower cost.
        threshold = F.floor(F.col(f"median_{measure}") * factor, 4)
        return threshold.try_cast(SOURCE_COLUMNS[measure]).alias(f"{measure}_limit")

    thresholds = _product_medians(lines, ["quantity", "unit_price"]).select(
        "description",
        F.col("median_quantity").cast("double"),
        F.col("median_unit_price").cast("double").alias("median_price"),
        build_threshold("quantity", quantity_factor),
        build_threshold("unit_price", price_factor),
    )
    flagged = lookup_join(lines, materialize(thresholds), "description").selectExpr(
        *lines.columns,
        "median_quantity",
        "median_price",
        "(quantity > quantity_limit) IS TRUE AS odd_quantity",
        "(unit_price > unit_price_limit) IS TRUE AS odd_price",
    )
    return flagged.filter("odd_quantity OR odd_price")


def _product_medians(lines: DataFrame, measures: list[str]) -> DataFrame:
    value_counts = lines.groupBy("description", *measures).count()
    middle_values = order_statistics(
        value_counts.unpivot(["description", "count"], measures, "measure", "value"),
        ["description", "measure"],
        {"lower": F.expr("(n - 1) div 2"), "upper": F.expr("n div 2")},
    )
    median = F.expr("(lower + upper) * 0.5")
    return middle_values.groupBy("description").agg(
        *(
            F.max(F.when(F.col("measure") == m, median)).alias(f"median_{m}")
            for m in measures
        )
    )


def product_name_groups(lines: DataFrame) -> DataFrame:
    """Group descriptions transitively linked by shared stock codes, as they may be one product.

    Each description is linked to the minimum description of each of its stock codes. This gives the
    same connected components as linking all pairs, with only one edge per description and code.
    """
    pair_counts = materialize(
        filter_not_null(lines, "description")
        .groupBy("description", "stock_code")
        .count()
    )
    by_stock_code = filter_not_null(pair_counts, "stock_code").groupBy("stock_code")
    anchors = materialize(by_stock_code.agg(F.min("description").alias("anchor")))
    with_anchors = lookup_join(pair_counts, anchors, "stock_code", "left")
    edges = (
        filter_not_null(with_anchors, "anchor")
        .select("description", "anchor")
        .toDF("a", "b")
    )
    components = connected_components(edges).toDF("description", "group_name")

    names = with_anchors.groupBy("description").agg(
        F.sum("count").alias("n_lines"),
        F.count_if(F.col("anchor") == F.col("description")).alias("n_anchored"),
    )
    names = names.join(components, "description", "left")
    names = materialize(
        names.withColumn("group_name", F.coalesce("group_name", "description"))
    )
    group_sizes = names.groupBy("group_name").agg(
        F.count("*").alias("n_names"), F.sum("n_anchored").alias("n_codes")
    )
    with_sizes = lookup_join(names, group_sizes, "group_name")
    return with_sizes.select(
        "description", "group_name", "n_names", "n_codes", "n_lines"
    )
