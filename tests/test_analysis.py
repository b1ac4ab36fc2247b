"""End-to-end tests of the analysis pipeline, from CSV ingestion to serving requests."""

import pytest

from tests.support import samples
from tests.support.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.faults import stopped_at_commit
from tillsight.cli.main import main
from tillsight.jobs.analysis import CONTROL_COLUMNS, control_totals, run_analysis
from tillsight.queries import (
    customers_sql,
    exports,
    exports_sql,
    products_sql,
    sales_sql,
)
from tillsight.queries.index import QUERIES
from tillsight.schemas import SOURCE_COLUMNS
from tillsight.sources.published import PublishedTables
from tillsight.sources.tables import read_table, table_path

EXPECTED_OUTPUTS = {
    "top_countries": (sales_sql.TOP_COUNTRIES, "n_lines"),
    "top_products": (sales_sql.TOP_PRODUCTS, "quantity"),
    "monthly_revenue": (sales_sql.MONTHLY_REVENUE, "revenue"),
    "rfm": (customers_sql.RFM, "recency"),
    "rfm_histograms": (customers_sql.RFM_HISTOGRAMS, "n_customers"),
    "fit_scaler": (customers_sql.FIT_SCALER, "mean"),
    "segment_customers": (customers_sql.RFM, "monetary"),
    "product_catalog": (products_sql.PRODUCT_CATALOG, "n_buyers"),
    "build_recommendations": (products_sql.BUILD_RECOMMENDATIONS, "similarity"),
}


def test_control_totals_match_standalone_queries(spark, odd_data, tmp_path):
    lines = run_sql(exports_sql.CLEAN_CSV_EXPORTS, odd_data).to_pylist()
    cleaned_data_dir = samples.write_data_dir(tmp_path, {"invoice_lines": lines})
    n_points = len(run_sql(customers_sql.STANDARDIZE_RFM, cleaned_data_dir))
    expected = [("elbow_curve", 10, 55), ("train_segment_model", 4, n_points)]
    for name, (sql, column) in EXPECTED_OUTPUTS.items():
        values = run_sql(sql, cleaned_data_dir)[column].to_pandas()
        expected.append((name, len(values), pytest.approx(values.sum())))
    assert collect_sorted_rows(exports.analysis_run(spark, odd_data)) == sorted(
        expected
    )


def test_published_schemas_match_standalone_queries(spark, odd_data, output):
    tables = run_analysis(read_table(spark, odd_data, "export_files"), output)
    assert len(CONTROL_COLUMNS) == 11
    for query, (table, _) in CONTROL_COLUMNS.items():
        assert (
            tables.read(table).dtypes == QUERIES[query](spark, odd_data).dtypes
        ), query


def test_cli_analyzes_csv_and_serves_requests(spark, odd_data, tmp_path, output):
    records = [
        [row[name] for name in SOURCE_COLUMNS] for row in samples.gift_shop_lines()
    ]
    export_path = tmp_path / "sales.csv"
    export_path.write_bytes(samples.make_export_csv(records).encode("latin-1"))
    analyze_args = ["analyze", f"--exports={export_path}", f"--output={output}"]
    assert main(analyze_args) == 0
    first_run = PublishedTables(spark, output)
    report_df = first_run.read("cluster_report")
    assert report_df.first().overall_silhouette == pytest.approx(0.318243, abs=1e-6)
    assert {"rank_label", "rule_label"} <= set(report_df.columns)

    export_path.write_bytes(samples.make_export_csv(records * 2).encode())
    with stopped_at_commit(2):
        main(analyze_args)
    assert_same_rows(
        control_totals(PublishedTables(spark, output)), control_totals(first_run)
    )

    answers_path = str(tmp_path / "answers")
    kinds = ("segment", "product")
    request_args = [
        f"--{kind}-requests={table_path(odd_data, f'{kind}_requests')}"
        for kind in kinds
    ]
    assert (
        main(
            ["serve", f"--trained={output}", f"--output={answers_path}", *request_args]
        )
        == 0
    )
    mug_df = (
        PublishedTables(spark, answers_path)
        .read("product_answers")
        .where("item = 'MUG'")
    )
    assert dict(collect_sorted_rows(mug_df, "rank", "neighbor")) == {
        1: "LAMP",
        2: "FRAME",
        3: "CAFÉ SIGN",
    }
