"""DuckDB common table expressions (CTEs) shared by the other `*_sql` modules.

The SQL favours clarity and correctness over performance, so it uses self-joins and sorts freely.
"""

SOURCE_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country"
HAS_CUSTOMER = r"coalesce(regexp_full_match(customer_id, '[0-9]+(\.[0-9]*)?'), false)"
IS_CANCELLED = "coalesce(starts_with(invoice_no, 'C'), false)"
CUSTOMER_NUMBER = "regexp_extract(customer_id, '^0*([0-9]+)', 1)"


def clean_lines_sql(raw_table: str) -> str:
    """Build a query that cleans the invoice lines in `raw_table`."""
    return f"""
    SELECT * REPLACE ({CUSTOMER_NUMBER} AS customer_id),
           (quantity * unit_price::DECIMAL(38, 4))::DECIMAL(38, 4) AS line_total
    FROM {raw_table}
    WHERE {HAS_CUSTOMER} AND NOT {IS_CANCELLED} AND quantity > 0 AND unit_price > 0"""


def recency(last_purchase: str, latest_sale: str) -> str:
    """Build an expression for whole days from `last_purchase` to one day after `latest_sale`."""
    return f"(epoch_us({latest_sale} + INTERVAL 1 DAY) - epoch_us({last_purchase})) // 86400000000"


def cluster_assignments_sql(features_table: str) -> str:
    """Build a query that adds z-scores and the nearest deployed centre to complete feature rows."""
    return f"""
    SELECT * EXCLUDE (nearest), nearest.cluster_id, nearest.distance
    FROM (
        SELECT z.*, (
            SELECT min({{
                'distance': list_distance(centre, [z_recency, z_frequency, z_monetary]),
                'cluster_id': cluster_id
            }})
            FROM deployed_centres
        ) AS nearest
        FROM (
            SELECT x.*,
                   (recency - r.mean) / r.scale AS z_recency,
                   (frequency - f.mean) / f.scale AS z_frequency,
                   (monetary::DOUBLE - m.mean) / m.scale AS z_monetary
            FROM {features_table} x
            JOIN deployed_scaler r ON r.feature = 'recency'
            JOIN deployed_scaler f ON f.feature = 'frequency'
            JOIN deployed_scaler m ON m.feature = 'monetary'
        ) z
    )"""


def month_spine_sql(table: str) -> str:
    """Build a query for every `month_end` from a table's earliest `invoice_ts` to its latest."""
    return f"""
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(invoice_ts)), max(invoice_ts), INTERVAL 1 MONTH
    ))) AS month_end
    FROM {table}"""


def recommender_ctes(
    lines_table: str, prefix: str = "", limit: str = "LIMIT 2000", length: int = 5
) -> str:
    """Build the `catalog`, `owned`, `pairs` and `lists` CTEs, adding `prefix` to their names."""
    return f"""
{prefix}catalog AS (
    SELECT description, row_number() OVER (ORDER BY count(*) DESC, description) AS popularity_rank,
           count(*) AS n_lines, count(DISTINCT customer_id) AS n_buyers
    FROM {lines_table} WHERE description IS NOT NULL
    GROUP BY description ORDER BY popularity_rank {limit}
),
{prefix}owned AS (
    SELECT DISTINCT customer_id, description, popularity_rank
    FROM {lines_table} JOIN {prefix}catalog USING (description)
),
{prefix}pairs AS (
    SELECT a.description AS item, b.description AS neighbor, coalesce(shared, 0) AS co_buyers,
           a.n_buyers AS buyers_a, b.n_buyers AS buyers_b,
           a.popularity_rank AS item_rank, b.popularity_rank AS neighbor_rank,
           co_buyers / sqrt(a.n_buyers * b.n_buyers) AS similarity
    FROM {prefix}catalog a
    JOIN {prefix}catalog b ON true
    LEFT JOIN (
        SELECT x.popularity_rank AS x, y.popularity_rank AS y, count(*) AS shared
        FROM {prefix}owned x JOIN {prefix}owned y USING (customer_id) GROUP BY ALL
    ) ON x = a.popularity_rank AND y = b.popularity_rank
),
{prefix}lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY item_rank ORDER BY co_buyers * co_buyers / buyers_b DESC, neighbor
    ) AS rank
    FROM {prefix}pairs WHERE item_rank != neighbor_rank QUALIFY rank <= {length}
)"""


def histograms_sql(table: str) -> str:
    """Build a 30-bin histogram query per `feature`. `value` must have at most four decimals."""
    return f"""
    WITH units AS (SELECT feature, (value * 10000)::HUGEINT AS x FROM {table}),
    ranges AS (
        SELECT feature, if(min(x) = max(x), 5000, 0) AS margin,
               min(x) - margin AS least, max(x) + margin - least AS span
        FROM units GROUP BY feature
    ),
    bins AS (SELECT *, unnest(range(30)) AS bin FROM ranges)
    SELECT feature, bin, (30 * least + span * bin) / 300000 AS lo,
           (30 * least + span * (bin + 1)) / 300000 AS hi,
           (
               SELECT count(*) FROM units
               WHERE units.feature = bins.feature AND 30 * (x - least) >= span * bin
                 AND (30 * (x - least) < span * (bin + 1) OR bin = 29)
           ) AS n
    FROM bins"""


LINES = f"lines AS ({clean_lines_sql('invoice_lines')})"

FEATURES = f"""{LINES},
features AS (
    SELECT customer_id, {recency("max(invoice_ts)", "max(max(invoice_ts)) OVER ()")} AS recency,
           count(DISTINCT invoice_no) AS frequency, sum(line_total) AS monetary
    FROM lines GROUP BY customer_id
),
customers AS (FROM features WHERE recency IS NOT NULL)"""

CLUSTERED = f"""{FEATURES},
clustered AS ({cluster_assignments_sql("customers")})"""

SEGMENTED = f"""{CLUSTERED},
segmented AS (FROM clustered LEFT JOIN deployed_labels USING (cluster_id))"""

SNAPSHOTS = f"""{LINES},
snapshots AS (
    SELECT month_end, customer_id,
           {recency("max(invoice_ts)", "max(max(invoice_ts)) OVER same_month")} AS recency,
           count(DISTINCT invoice_no) AS frequency, sum(line_total) AS monetary
    FROM ({month_spine_sql("lines")}) JOIN lines ON invoice_ts::DATE <= month_end
    GROUP BY month_end, customer_id
    WINDOW same_month AS (PARTITION BY month_end)
)"""

RECOMMENDER = f"{LINES}, {recommender_ctes('lines')}"

SEGMENT_ANSWERS = f"""
checked AS (
    SELECT *, CASE
        WHEN recency IS NULL OR recency < 0 THEN 'bad_recency'
        WHEN frequency IS NULL OR frequency < 1 THEN 'bad_frequency'
        WHEN monetary IS NULL OR NOT isfinite(monetary) OR monetary < 0 THEN 'bad_monetary'
    END AS reject_reason
    FROM segment_requests
),
segment_answers AS (
    FROM ({cluster_assignments_sql("(FROM checked WHERE reject_reason IS NULL)")})
    LEFT JOIN deployed_labels USING (cluster_id)
    UNION ALL BY NAME
    FROM checked WHERE reject_reason IS NOT NULL
)"""

PRODUCT_ANSWERS = f"""{RECOMMENDER},
product_answers AS (
    SELECT request_id, coalesce(rank, 0) AS rank, requested_at, r.item,
           CASE WHEN coalesce(r.item, '') = '' THEN 'empty_request'
                WHEN neighbor IS NULL THEN 'not_found' ELSE 'ok' END AS status,
           neighbor
    FROM (SELECT DISTINCT * FROM product_requests) r
    LEFT JOIN lists ON nullif(r.item, '') = lists.item
)"""
