"""Lapse (churn) risk: the probability that a customer makes no purchase in the next period."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import days_before
from tillsight.operators.cleaning import filter_not_null
from tillsight.operators.rfm import (
    FEATURES,
    collapse_invoices,
    customer_aggregates,
    history_days,
    holdout_cutoff,
    with_recency,
)
from tillsight.plans.scratch import materialize

HORIZON_DAYS = 90
DAYS_PER_YEAR = 365
# If either class has fewer examples than this, use fallback weights instead of fitting a model.
MIN_EXAMPLES = 40
FALLBACK_RECENCY_WEIGHT = 0.3


def lapse_risk(lines: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Score customers as of `horizon_days` before the latest sale, returning `risk` and `lapsed`.

    Training uses no data after that cutoff. It uses two earlier periods of the same length: the
    preceding one, for the current lapse rate, and the one a year earlier, for seasonality. If the
    history is too short, it is split in half and the risk is extrapolated to the full horizon.
    """
    cutoff = holdout_cutoff(lines, horizon_days)
    training_days = max(min(horizon_days, history_days(lines, cutoff) // 2), 1)
    seasonal_lag = math.ceil(horizon_days / DAYS_PER_YEAR) * DAYS_PER_YEAR
    lengths = {
        0: horizon_days,
        seasonal_lag: training_days,
        training_days: training_days,
    }
    periods = _labelled_periods(lines, cutoff, lengths)
    risk = F.pow(
        _fit_risk_model(periods.filter("days_back > 0")), horizon_days / training_days
    )
    holdout = periods.filter("days_back = 0")
    return holdout.select("customer_id", *FEATURES, risk.alias("risk"), "lapsed")


def _labelled_periods(
    lines: DataFrame, cutoff: Column, lengths: dict[int, int]
) -> DataFrame:
    """Compute features as of each `days_back` offset, labelled from the period that follows."""
    # Lines of an invoice can be pre-aggregated as long as no period boundary separates them.
    boundaries = {
        days_back - span
        for days_back, length in lengths.items()
        for span in (0, length)
    }
    cutoff_flags = [
        F.col("invoice_ts") <= days_before(cutoff, days) for days in sorted(boundaries)
    ]
    periods = F.map_from_arrays(F.lit(list(lengths)), F.lit(list(lengths.values())))
    as_of = days_before(cutoff, F.col("days_back"))
    is_known = F.col("invoice_ts") <= as_of
    masked = {
        c: F.when(is_known, F.col(c))
        for c in ("invoice_ts", "invoice_no", "line_total")
    }
    totals = (
        collapse_invoices(lines, *cutoff_flags)
        .select("*", F.explode(periods).alias("days_back", "length"))
        .filter(days_before(F.col("invoice_ts"), F.col("length")) <= as_of)
        .withColumns({"known": is_known, **masked})
        .groupBy("days_back", "customer_id")
        .agg(*customer_aggregates(), F.bool_and("known").alias("lapsed"))
    )
    return materialize(
        with_recency(materialize(filter_not_null(totals, "last_purchase")), "days_back")
    )


def _fit_risk_model(training: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    With too few examples, fall back to a heuristic in which risk increases with recency.
    """
    log_recency = F.log1p("recency")
    n, n_lapsed, mean = training.agg(
        F.count("*"), F.count_if("lapsed"), F.avg(log_recency)
    ).first()
    if min(n_lapsed, n - n_lapsed) < MIN_EXAMPLES:
        base_odds = (n_lapsed + 1) / (n - n_lapsed + 1)
        return 1 / (
            1 + F.exp(FALLBACK_RECENCY_WEIGHT * ((mean or 0) - log_recency)) / base_odds
        )
    terms = [*map(F.log1p, FEATURES), F.col("recency") / DAYS_PER_YEAR]
    examples = training.select(
        array_to_vector(F.array(*terms)).alias("features"),
        F.col("lapsed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples)
    term_weights = zip(terms, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (term * weight for term, weight in term_weights), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))
