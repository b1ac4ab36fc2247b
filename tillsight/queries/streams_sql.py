"""DuckDB reference SQL for the final results of the streaming queries."""

from tillsight.queries.exports_sql import RECORDS
from tillsight.queries.inputs_sql import (
    LINES,
    PRODUCT_ANSWERS,
    RECOMMENDER,
    SEGMENT_ANSWERS,
    SEGMENTED,
)
from tillsight.queries.segments_sql import TIMED_SEGMENT_ANSWERS

STREAM_PREDICT_SEGMENT = TIMED_SEGMENT_ANSWERS

STREAM_RECOMMENDATIONS = f"WITH {PRODUCT_ANSWERS} FROM product_answers"

STREAM_SCORING_MONITOR = f"""
WITH {SEGMENT_ANSWERS},
hours AS (
    SELECT date_trunc('hour', requested_at) AS hour_start,
           coalesce(reject_reason, segment, 'Unlabelled') AS outcome, count(*) AS n_requests
    FROM segment_answers GROUP BY ALL
)
SELECT *, n_requests / sum(n_requests) OVER (PARTITION BY hour_start) AS share FROM hours"""

STREAM_CSV_EXPORTS = f"WITH {RECORDS} FROM raw_lines"

STREAM_DAILY_SALES = f"""
WITH {LINES}
SELECT invoice_ts::DATE AS sale_date, country, count(*) AS n_lines,
       sum(quantity)::BIGINT AS quantity, sum(line_total)::DOUBLE AS revenue
FROM lines WHERE invoice_ts IS NOT NULL AND country IS NOT NULL GROUP BY ALL"""

STREAM_TOP_PRODUCTS = f"""
WITH {LINES},
windows AS (
    SELECT invoice_ts::DATE + ahead::INT AS last_day, description, sum(quantity)::BIGINT AS quantity
    FROM (SELECT *, unnest(range(7)) AS ahead FROM lines)
    WHERE invoice_ts IS NOT NULL AND description IS NOT NULL GROUP BY ALL
)
SELECT last_day,
       row_number() OVER (PARTITION BY last_day ORDER BY quantity DESC, description) AS rank,
       description, quantity
FROM windows QUALIFY rank <= 10"""

STREAM_CUSTOMER_SEGMENTS = f"""
WITH {SEGMENTED}
SELECT customer_id, f.recency, f.frequency, f.monetary::DOUBLE AS monetary, cluster_id, segment
FROM features f LEFT JOIN segmented USING (customer_id)"""

STREAM_ITEM_COOCCURRENCE = f"""
WITH {RECOMMENDER}
SELECT item AS item_a, neighbor AS item_b, co_buyers, buyers_a, buyers_b, similarity
FROM pairs WHERE item < neighbor AND co_buyers > 0"""
