"""DuckDB reference SQL for the queries that apply the deployed segment model."""

from tillsight.queries.inputs_sql import (
    CLUSTERED,
    SEGMENT_ANSWERS,
    SEGMENTED,
    SNAPSHOTS,
    month_spine_sql,
    cluster_assignments_sql,
)

SCORED_SNAPSHOTS = f"""{SNAPSHOTS},
scored AS (FROM ({cluster_assignments_sql("snapshots")}) LEFT JOIN deployed_labels USING (cluster_id))"""

TIMED_SEGMENT_ANSWERS = f"""
WITH {SEGMENT_ANSWERS}
SELECT request_id, requested_at, reject_reason, z_recency, z_frequency, z_monetary, cluster_id,
       segment, if(reject_reason IS NULL, coalesce(advice, ''), NULL) AS advice
FROM segment_answers LEFT JOIN segment_advice USING (segment)"""

PREDICT_SEGMENT = f"SELECT * EXCLUDE (requested_at) FROM ({TIMED_SEGMENT_ANSWERS})"

ASSIGN_SEGMENTS = f"""
WITH {SEGMENTED}
SELECT * REPLACE (monetary::DOUBLE AS monetary, coalesce(advice, '') AS advice)
FROM segmented LEFT JOIN segment_advice USING (segment)"""

CLUSTER_PROFILE = f"""
WITH {CLUSTERED},
means AS (
    SELECT cluster_id, count(*) AS n_customers, avg(recency) AS avg_recency,
           avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary,
           row_number() OVER (ORDER BY avg(monetary) DESC, cluster_id) AS spend_order
    FROM clustered GROUP BY cluster_id
)
SELECT * EXCLUDE (spend_order), avg(spend_order) OVER (PARTITION BY avg_monetary) AS monetary_rank,
       spend_order, ['High-Value', 'Regular', 'Occasional', 'At-Risk'][spend_order] AS rank_label
FROM means"""

RULE_LABELS = f"""
SELECT cluster_id,
       quantile_cont(avg_monetary, 0.75) OVER () AS monetary_q75,
       quantile_cont(avg_frequency, 0.5) OVER () AS frequency_q50,
       quantile_cont(avg_frequency, 0.25) OVER () AS frequency_q25,
       quantile_cont(avg_recency, 0.5) OVER () AS recency_q50,
       CASE WHEN avg_monetary > monetary_q75 AND avg_frequency > frequency_q50 THEN 'High-Value'
            WHEN avg_recency > recency_q50 AND avg_frequency < frequency_q50 THEN 'At-Risk'
            WHEN avg_frequency >= frequency_q25 THEN 'Regular'
            ELSE 'Occasional' END AS rule_label
FROM ({CLUSTER_PROFILE})"""

SEGMENT_MONTHLY_REVENUE = f"""
WITH {SEGMENTED},
sales AS (
    SELECT segment, customer_id, invoice_ts, last_day(invoice_ts) AS month_end, line_total
    FROM lines JOIN segmented USING (customer_id)
    WHERE invoice_ts IS NOT NULL AND segment IS NOT NULL
)
SELECT month_end, segment, coalesce(sum(line_total), 0)::DOUBLE AS revenue,
       count(DISTINCT customer_id) AS n_buyers,
       revenue / nullif(sum(revenue) OVER (PARTITION BY month_end), 0) AS revenue_share
FROM ({month_spine_sql("sales")}) JOIN (SELECT DISTINCT segment FROM sales) ON true
LEFT JOIN sales USING (month_end, segment) GROUP BY month_end, segment"""

SEGMENT_TOP_PRODUCTS = f"""
WITH {SEGMENTED},
units AS (
    SELECT segment, description, sum(quantity)::BIGINT AS quantity
    FROM lines JOIN segmented USING (customer_id)
    WHERE description IS NOT NULL AND segment IS NOT NULL GROUP BY ALL
)
SELECT segment,
       row_number() OVER (PARTITION BY segment ORDER BY quantity DESC, description) AS rank,
       description, quantity,
       quantity / sum(quantity) OVER (PARTITION BY segment)
           / (sum(quantity) OVER (PARTITION BY description) / sum(quantity) OVER ()) AS lift
FROM units QUALIFY rank <= 10"""

SEGMENT_MIGRATION = f"""
WITH {SCORED_SNAPSHOTS},
named AS (SELECT month_end, customer_id, coalesce(segment, 'Unlabelled') AS segment FROM scored),
moves AS (
    SELECT now.month_end, coalesce(earlier.segment, 'New') AS from_segment,
           now.segment AS to_segment, count(*) AS n_customers
    FROM named now LEFT JOIN named earlier
      ON now.customer_id = earlier.customer_id AND last_day(earlier.month_end + 1) = now.month_end
    GROUP BY ALL
)
SELECT *, n_customers / sum(n_customers) OVER (PARTITION BY month_end, from_segment) AS share
FROM moves"""

SEGMENT_HISTORY = f"""
WITH {SCORED_SNAPSHOTS},
runs AS (
    SELECT *, max(month_end) OVER () AS last_month,
           row_number() OVER (PARTITION BY customer_id ORDER BY month_end)
           - row_number() OVER (PARTITION BY customer_id, cluster_id ORDER BY month_end) AS run
    FROM scored
)
SELECT customer_id, min(month_end) AS valid_from,
       if(max(month_end) < last_month, last_day(max(month_end) + 1), NULL) AS valid_to,
       cluster_id, segment, max(month_end) = last_month AS is_current
FROM runs GROUP BY customer_id, cluster_id, segment, run, last_month"""

MODEL_DRIFT = f"""
WITH {SNAPSHOTS},
moments AS (
    SELECT month_end, feature, count(*) AS n_customers, avg(value) AS mean, stddev_pop(value) AS std
    FROM snapshots UNPIVOT (value FOR feature IN (recency, frequency, monetary)) GROUP BY ALL
)
SELECT moments.*, (moments.mean - deployed.mean) / scale AS mean_shift, std / scale AS scale_ratio
FROM moments JOIN deployed_scaler deployed USING (feature)"""
