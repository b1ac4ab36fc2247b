"""Tests for physical plan properties that determine query performance on a cluster."""

import re

import pytest

from tillsight.operators.rfm import customer_aggregates
from tillsight.queries import products, sales
from tillsight.queries.inputs import read_model_with_advice, read_lines
from tillsight.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, plan_of):
    plan = plan_of(sales.top_countries(spark, small_data))
    filters = re.search("PushedFilters: (.*)", plan)[1]
    assert (
        "GreaterThan(quantity,0)" in filters
        and "StringStartsWith(invoice_no,C)" in filters
    )
    assert "description" not in re.search("ReadSchema: (.*)", plan)[1]
    assert "TakeOrderedAndProject" in plan


def test_customer_aggregation_first_shuffles_by_customer_and_invoice(
    spark, small_data, plan_of
):
    totals = (
        read_lines(spark, small_data).groupBy("customer_id").agg(*customer_aggregates())
    )
    first_shuffle = re.search(r"hashpartitioning\((.*?)\)", plan_of(totals))[1]
    assert "customer_id" in first_shuffle and "invoice_no" in first_shuffle


def test_scoring_plan_has_no_shuffle_join_or_python_udf(spark, small_data, plan_of):
    requests = read_table(spark, small_data, "segment_requests")
    plan = plan_of(read_model_with_advice(spark, small_data).answer(requests))
    assert not re.search("Exchange|Join|Python", plan)


@pytest.mark.parametrize(
    "query", [products.customer_recommendations, products.recommendations_all_products]
)
def test_recommendations_use_window_group_limit_without_cross_join(
    spark, odd_data, plan_of, query
):
    plan = plan_of(query(spark, odd_data))
    assert "WindowGroupLimit" in plan
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert (
        "REPARTITION_BY_COL" not in plan
    ), "Spark may put rows that multiply into a single task"
