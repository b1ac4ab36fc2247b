"""Trained models outperform their baselines on a holdout period."""

import random
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import samples
from tests.support.brute_force import area_under_roc
from tests.support.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tillsight.operators.cleaning import clean_lines
from tillsight.operators.factors import latent_recommendations
from tillsight.operators.lapse import lapse_risk
from tillsight.operators.rfm import holdout_cutoff
from tillsight.operators.stock import stock_plan
from tillsight.queries import customers, products, quality_sql
from tillsight.queries.inputs import read_lines


def split_at_cutoff(data_dir):
    lines = run_sql(quality_sql.CLEAN_TRANSACTIONS, data_dir).to_pandas()
    cutoff = lines.invoice_ts.max() - pd.Timedelta(days=90)
    return lines[lines.invoice_ts <= cutoff], lines[lines.invoice_ts > cutoff]


def test_lapse_risk_scores(spark, shop):
    train, holdout = split_at_cutoff(shop)
    history = train.groupby("customer_id")
    scores = customers.lapse_risk_scores(spark, shop).orderBy("customer_id").toPandas()
    assert list(scores.customer_id) == list(history.groups)
    time_since_purchase = train.invoice_ts.max() - history.invoice_ts.max()
    assert list(scores.recency) == list(time_since_purchase.dt.days + 1)
    assert list(scores.frequency) == list(history.invoice_no.nunique())
    assert list(scores.monetary) == list(history.line_total.sum().astype(float))
    assert list(scores.lapsed) == list(~scores.customer_id.isin(holdout.customer_id))

    assert scores.risk.between(0, 1).all()
    assert scores.risk.mean() == pytest.approx(scores.lapsed.mean(), abs=0.1)
    recency_auc = area_under_roc(scores.recency, scores.lapsed)
    assert area_under_roc(scores.risk, scores.lapsed) > recency_auc


@pytest.mark.parametrize("first_day", ["2023-04-01", "2023-07-01", "2023-08-01"])
def test_lapse_risk_with_short_history(spark, large_data, first_day):
    lines = read_lines(spark, large_data).where(f"invoice_ts >= '{first_day}'")
    scores = lapse_risk(lines).toPandas()
    assert len(scores) > 1000
    assert scores.risk.mean() == pytest.approx(scores.lapsed.mean(), abs=0.1)
    recency_auc = area_under_roc(scores.recency, scores.lapsed)
    assert area_under_roc(scores.risk, scores.lapsed) > recency_auc - 0.02


def test_lapse_risk_increases_with_recency_without_training_examples(gift_shop):
    risks = [
        risk
        for _, risk in collect_sorted_rows(lapse_risk(gift_shop, 5), "recency", "risk")
    ]
    assert len(risks) == 4 and risks == sorted(set(risks))


@pytest.mark.parametrize("n_products", [30, 60, 100])
def test_latent_factors_beat_popularity_baseline_on_small_catalog(spark, n_products):
    rng, rows = random.Random(n_products), []
    for customer in range(800):
        weights = [
            (6 if n % 5 == customer % 5 else 1) / (5 + n) for n in range(n_products)
        ]
        for month in rng.choices(range(1, 13), k=12):
            name = f"P{rng.choices(range(n_products), weights)[0]}"
            ts = f"2023-{month:02}-15"
            rows.append(
                samples.line(customer_id=str(customer), description=name, invoice_ts=ts)
            )
    lines = clean_lines(samples.make_dataframe(spark, "invoice_lines", rows))
    hits = (
        latent_recommendations(lines)
        .where("bought_later")
        .select("customer_id")
        .distinct()
    )

    sales = pd.DataFrame(rows).assign(is_past=lambda df: df.invoice_ts <= "2023-09-16")
    best_sellers = sales[sales.is_past].description.value_counts().index
    baseline_hits = 0
    for _, purchases in sales.groupby("customer_id"):
        baseline = best_sellers.difference(
            purchases.description[purchases.is_past], sort=False
        )[:5]
        baseline_hits += purchases.description[~purchases.is_past].isin(baseline).any()
    assert hits.count() > baseline_hits


def test_latent_factor_recommendations(spark, shop):
    train, holdout = split_at_cutoff(shop)
    lines_per_product = train.groupby("description").size()
    catalog = list(
        lines_per_product.sort_values(ascending=False, kind="stable").index[:2000]
    )
    seen = (
        train[train.description.isin(catalog)]
        .groupby("customer_id")
        .description.agg(set)
    )
    relevant = set(zip(holdout.customer_id, holdout.description, strict=True))

    all_recs = (
        products.latent_factor_recommendations(spark, shop).orderBy("rank").toPandas()
    )
    assert set(all_recs.customer_id) == set(seen.index)
    baseline_hits = 0
    for customer, recs in all_recs.groupby("customer_id"):
        assert list(recs["rank"]) == [1, 2, 3, 4, 5]
        assert len(set(recs.description) - seen[customer]) == 5
        assert np.isfinite(recs.score).all() and recs.score.is_monotonic_decreasing
        assert list(recs.bought_later) == [
            (customer, d) in relevant for d in recs.description
        ]
        best_sellers = [
            d for d in catalog[: len(seen[customer]) + 5] if d not in seen[customer]
        ]
        baseline_hits += any((customer, d) in relevant for d in best_sellers[:5])
    assert all_recs[all_recs.bought_later].customer_id.nunique() > baseline_hits


@pytest.mark.parametrize(
    ("data", "period"),
    [
        ("medium_data", "true"),
        ("medium_data", "invoice_ts < '2023-03-01'"),
        ("large_data", "true"),
        ("large_data", "invoice_ts > '2023-04-01'"),
        ("large_data", "invoice_ts < '2022-10-15'"),
    ],
)
def test_stock_plan_beats_naive_forecast(spark, request, data, period):
    plan = stock_plan(
        read_lines(spark, request.getfixturevalue(data)).where(period)
    ).toPandas()
    assert plan.description.is_unique and (plan[["forecast", "stock_level"]] >= 0).all(
        axis=None
    )

    def error(forecast, power):
        return ((forecast - plan.actual_units).abs() ** power).sum()

    def cost(stock):
        return np.maximum(
            9 * (plan.actual_units - stock), stock - plan.actual_units
        ).sum()

    for power in (1, 2):
        assert error(plan.forecast, power) < error(plan.recent_units, power)
    assert cost(plan.stock_level) < min(
        cost(plan.recent_units), cost(2 * plan.recent_units)
    )


@pytest.mark.parametrize(
    ("predict", "outcome"),
    [
        (lapse_risk, "lapsed"),
        (latent_recommendations, "bought_later"),
        (partial(stock_plan, period_days=90), "actual_units"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, small_data, predict, outcome
):
    lines = read_lines(spark, small_data)
    is_train = F.col("invoice_ts") <= holdout_cutoff(lines, 90)
    masked = {
        c: F.when(is_train, F.col(c)).otherwise("1")
        for c in ("customer_id", "description")
    }
    assert_same_rows(
        predict(lines.withColumns(masked)).drop(outcome), predict(lines).drop(outcome)
    )
