"""End-to-end analysis job, from CSV exports to summaries, segments and recommendations.

All tables are published atomically as one version. Serving jobs can read from the same path and
continue to see the previous version until this run commits.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from tillsight.functions.money import cast_to_double
from tillsight.jobs.ingest import stage_clean_exports
from tillsight.jobs.training import build_fitted_tables, log_clusters
from tillsight.operators import sales
from tillsight.operators.customers import feature_histograms
from tillsight.operators.rfm import (
    FEATURES,
    customer_features,
    filter_complete_customers,
)
from tillsight.operators.scaling import Z_COLUMNS, scaler_table
from tillsight.operators.segment_reports import sample_clusters
from tillsight.operators.selection import train_with_elbow_curve
from tillsight.operators.silhouette import silhouette_scores
from tillsight.operators.similarity import build_recommender
from tillsight.plans.concurrency import run_concurrently
from tillsight.sources.models import build_recommender_tables
from tillsight.sources.published import PublishedTables

# Maps each output reported by `control_totals` to its source table and the column to sum.
CONTROL_COLUMNS = {
    "top_countries": ("top_countries", "n_lines"),
    "top_products": ("top_products", "quantity"),
    "monthly_revenue": ("monthly_revenue", "revenue"),
    "rfm": ("rfm", "recency"),
    "rfm_histograms": ("rfm_histograms", "n_customers"),
    "fit_scaler": ("feature_scales", "mean"),
    "elbow_curve": ("elbow_curve", "k"),
    "train_segment_model": ("segment_model", "n_customers"),
    "segment_customers": ("customer_segments", "monetary"),
    "product_catalog": ("catalog", "n_buyers"),
    "build_recommendations": ("recommendations", "similarity"),
}
MEAN_COLUMNS = [f"avg_{feature}" for feature in FEATURES]
MODEL_COLUMNS = [
    "cluster_id",
    "segment",
    *Z_COLUMNS,
    "n_customers",
    *MEAN_COLUMNS,
    "inertia",
]


def run_analysis(
    deliveries_df: DataFrame,
    output_path: str,
    strict: bool = False,
    time_format: str | None = None,
) -> PublishedTables:
    """Stage the cleaned export lines, build all derived tables and publish them in one commit."""
    tables = PublishedTables(deliveries_df.sparkSession, output_path)
    stage_clean_exports(deliveries_df, tables, strict, time_format)
    lines = tables.read("clean_lines")
    tasks = (_stage_segments, _stage_recommendations, _stage_sales)
    run_concurrently(tables.spark, [partial(task, lines, tables) for task in tasks])
    log_clusters(tables.commit())
    return tables


def control_totals(tables: PublishedTables) -> DataFrame:
    """Read back each main output and return its row count and a column total for reconciliation."""

    def compute_totals(output_name: str, table_name: str, col_name: str) -> DataFrame:
        return tables.read(table_name).selectExpr(
            f"'{output_name}' AS output_name",
            "count(*) AS n_rows",
            f"coalesce(double(sum({col_name})), 0) AS total",
        )

    totals_dfs = (
        compute_totals(name, *source) for name, source in CONTROL_COLUMNS.items()
    )
    return reduce(DataFrame.union, totals_dfs)


def _stage_sales(lines: DataFrame, tables: PublishedTables) -> None:
    tables.write_all(
        {
            "top_countries": sales.top_countries(lines),
            "top_products": sales.top_products(lines),
            "monthly_revenue": sales.monthly_revenue(lines),
        }
    )


def _stage_recommendations(lines: DataFrame, tables: PublishedTables) -> None:
    tables.write_all(build_recommender_tables(build_recommender(lines)))


def _stage_segments(lines: DataFrame, tables: PublishedTables) -> None:
    features_df = customer_features(lines)
    customers_df = filter_complete_customers(features_df)
    sweep = train_with_elbow_curve(customers_df)
    fitted_tables = build_fitted_tables(features_df, sweep.model)
    silhouette_df = silhouette_scores(sweep.model.score(customers_df)).drop(
        "n_customers"
    )
    tables.write_all(
        {
            **fitted_tables,
            "cluster_report": fitted_tables["cluster_report"].join(
                silhouette_df, "cluster_id"
            ),
            "segment_model": fitted_tables["cluster_report"].select(MODEL_COLUMNS),
            "rfm": cast_to_double(features_df, "monetary"),
            "rfm_histograms": feature_histograms(features_df),
            "feature_scales": scaler_table(customers_df),
            "elbow_curve": sweep.report,
            "customer_segments": cast_to_double(
                sweep.model.segments(features_df), "monetary"
            ),
            "segment_points": sample_clusters(sweep.model.segments(customers_df)),
        }
    )
