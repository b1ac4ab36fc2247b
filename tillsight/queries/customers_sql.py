"""DuckDB reference SQL for the customer queries."""

from tillsight.queries.inputs_sql import (
    CUSTOMER_NUMBER,
    FEATURES,
    HAS_CUSTOMER,
    IS_CANCELLED,
    LINES,
    SNAPSHOTS,
    histograms_sql,
    month_spine_sql,
)


def _z_score(column: str) -> str:
    stddev = f"if(min({column}) OVER () < max({column}) OVER (), stddev_pop({column}) OVER (), NULL)"
    return f"coalesce(({column} - avg({column}) OVER ()) / {stddev}, 0)"


RFM = f"WITH {FEATURES} SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM features"

RFM_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY customer_id) AS rank, * FROM ({RFM}) QUALIFY rank <= 5"""

RFM_HISTOGRAMS = f"""
WITH {FEATURES},
zoomed AS (
    SELECT 'monetary' AS feature, monetary AS value FROM features WHERE monetary < 10000
    UNION ALL SELECT 'frequency', frequency FROM features WHERE frequency < 100
    UNION ALL SELECT 'recency', recency FROM customers
)
SELECT feature, bin, lo, hi, n AS n_customers FROM ({histograms_sql("zoomed")})"""

SPEND_DECILES = f"""
WITH {FEATURES},
placed AS (
    SELECT monetary, row_number() OVER (ORDER BY monetary DESC, customer_id) - 1 AS place,
           1 + 10 * place // count(*) OVER () AS decile
    FROM features
)
SELECT decile, count(*) AS n_customers, min(monetary)::DOUBLE AS min_monetary,
       max(monetary)::DOUBLE AS max_monetary, sum(monetary)::DOUBLE AS revenue,
       revenue / sum(revenue) OVER () AS revenue_share,
       sum(revenue) OVER (ORDER BY decile) / sum(revenue) OVER () AS cumulative_share
FROM placed GROUP BY decile"""

NET_CUSTOMER_SPEND = f"""
WITH {LINES},
entries AS (
    SELECT customer_id, line_total AS bought, 0 AS cancelled, NULL AS cancellation FROM lines
    UNION ALL
    SELECT {CUSTOMER_NUMBER}, 0, abs(quantity) * unit_price::DECIMAL(38, 4), invoice_no
    FROM invoice_lines WHERE {HAS_CUSTOMER} AND {IS_CANCELLED} AND quantity != 0 AND unit_price > 0
)
SELECT customer_id, sum(bought)::DOUBLE AS monetary, sum(cancelled)::DOUBLE AS cancelled_value,
       sum(bought - cancelled)::DOUBLE AS net_spend, count(DISTINCT cancellation) AS n_cancellations
FROM entries GROUP BY ALL"""

COHORT_RETENTION = f"""
WITH {LINES},
sales AS (
    SELECT customer_id, line_total, last_day(invoice_ts) AS month_end,
           min(month_end) OVER (PARTITION BY customer_id) AS cohort_month_end
    FROM lines WHERE invoice_ts IS NOT NULL
),
cohorts AS (SELECT cohort_month_end, count(DISTINCT customer_id) AS size FROM sales GROUP BY ALL)
SELECT cohort_month_end, date_diff('month', cohort_month_end, month_end) AS months_later,
       count(DISTINCT customer_id) AS n_buyers, n_buyers / size AS retention,
       coalesce(sum(line_total), 0)::DOUBLE AS revenue
FROM cohorts JOIN ({month_spine_sql("lines")}) ON month_end >= cohort_month_end
LEFT JOIN sales USING (cohort_month_end, month_end) GROUP BY cohort_month_end, month_end, size"""

FIT_SCALER = f"""
WITH {FEATURES}
SELECT feature, avg(value) AS mean, if(min(value) < max(value), stddev_pop(value), 1) AS scale,
       count(*) AS n_customers
FROM customers UNPIVOT (value FOR feature IN (recency, frequency, monetary)) GROUP BY feature"""

STANDARDIZE_RFM = f"""
WITH {FEATURES}
SELECT customer_id, {_z_score("recency")} AS z_recency, {_z_score("frequency")} AS z_frequency,
       {_z_score("monetary")} AS z_monetary
FROM customers"""

LOG_RFM_FEATURES = f"""
WITH {FEATURES},
logged AS (
    SELECT *, ln(1 + frequency) AS log_frequency, ln(1 + monetary) AS log_monetary FROM customers
)
SELECT customer_id, log_frequency, log_monetary, {_z_score("recency")} AS z_recency,
       {_z_score("log_frequency")} AS z_frequency, {_z_score("log_monetary")} AS z_monetary
FROM logged"""

CAP_RFM_OUTLIERS = f"""
SELECT customer_id,
       least(recency, quantile_cont(recency, 0.99) OVER ()) AS capped_recency,
       least(frequency, quantile_cont(frequency, 0.99) OVER ()) AS capped_frequency,
       least(monetary, quantile_cont(monetary, 0.99) OVER ()) AS capped_monetary
FROM ({RFM}) WHERE recency IS NOT NULL"""

RFM_QUINTILE_SCORES = f"""
WITH {FEATURES}
SELECT customer_id,
       1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m_score,
       concat(r_score, f_score, m_score) AS rfm_code
FROM customers"""

RFM_MONTHLY_SNAPSHOTS = f"""
WITH {SNAPSHOTS}
SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM snapshots"""

MERGE_RFM_INCREMENTS = f"""
WITH {LINES},
changes AS (
    SELECT customer_id, CASE
        WHEN bool_and(loaded_at < TIMESTAMP '2023-12-01') THEN 'untouched'
        WHEN bool_or(loaded_at < TIMESTAMP '2023-12-01') THEN 'updated'
        ELSE 'inserted'
    END AS change
    FROM lines GROUP BY ALL
)
FROM ({RFM}) JOIN changes USING (customer_id)"""

# The values whose percentiles `approx_value_quantiles` estimates.
MEASURED_VALUES = f"""
WITH {FEATURES}
SELECT 'line_total' AS measure, line_total::DOUBLE AS value FROM lines
UNION ALL
SELECT 'invoice_value', sum(line_total) FROM lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no
UNION ALL
SELECT measure, value FROM features UNPIVOT (value FOR measure IN (recency, frequency, monetary))"""

MATCHED_CANCELLATIONS = f"""
WITH {LINES},
cancellations AS (
    SELECT invoice_no, {CUSTOMER_NUMBER} AS customer_id, description, invoice_ts,
           abs(quantity) AS cancelled_quantity
    FROM invoice_lines WHERE {HAS_CUSTOMER} AND {IS_CANCELLED} AND quantity != 0 AND unit_price > 0
),
purchases AS (
    SELECT customer_id, description, invoice_ts AS purchase_ts,
           sum(quantity)::BIGINT AS purchase_quantity, sum(line_total)::DOUBLE AS paid
    FROM lines GROUP BY ALL
),
matched AS (
    SELECT *, (
        SELECT max(purchase_ts) FROM purchases p
        WHERE p.customer_id = c.customer_id AND p.description = c.description
          AND purchase_ts < invoice_ts
    ) AS purchase_ts
    FROM cancellations c
),
queued AS (
    SELECT *, purchase_quantity + cancelled_quantity - sum(cancelled_quantity) OVER (
        PARTITION BY customer_id, description, purchase_ts
        ORDER BY invoice_ts, invoice_no, cancelled_quantity ROWS UNBOUNDED PRECEDING
    ) AS units_left
    FROM matched LEFT JOIN purchases USING (customer_id, description, purchase_ts)
)
SELECT * EXCLUDE (paid, units_left),
       greatest(least(cancelled_quantity, coalesce(units_left, 0)), 0)::BIGINT AS returned_quantity,
       coalesce(returned_quantity * paid / purchase_quantity, 0) AS returned_value
FROM queued"""
