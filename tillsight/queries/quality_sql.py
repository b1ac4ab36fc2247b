"""DuckDB reference SQL for the cleaning and data quality queries."""

from tillsight.queries.inputs_sql import (
    HAS_CUSTOMER,
    IS_CANCELLED,
    LINES,
    RECOMMENDER,
    SOURCE_COLUMNS,
)

CLEAN_TRANSACTIONS = f"WITH {LINES} SELECT {SOURCE_COLUMNS}, line_total FROM lines"

COLUMN_PROFILE = f"""
SELECT unnest(string_split('{SOURCE_COLUMNS}', ', ')) AS column_name,
       unnest(range(1, 9)) AS column_no,
       unnest([
           'string', 'string', 'string', 'bigint', 'timestamp_ntz', 'decimal(18,4)', 'string',
           'string'
       ]) AS data_type,
       unnest(filled) AS n_non_null,
       n_rows - unnest(filled) AS n_null
FROM (
    SELECT count(*) AS n_rows, [
        count(invoice_no), count(stock_code), count(description), count(quantity),
        count(invoice_ts), count(unit_price), count(customer_id), count(country)
    ] AS filled
    FROM invoice_lines
)"""

QUALITY_REPORT = f"""
SELECT check_name, n_rows FROM (
    SELECT count(*) AS all_rows,
           count(*) FILTER (
               invoice_no IS NULL OR stock_code IS NULL OR description IS NULL
               OR quantity IS NULL OR invoice_ts IS NULL OR unit_price IS NULL
               OR customer_id IS NULL OR country IS NULL
           ) AS any_missing,
           count(*) FILTER (customer_id IS NULL) AS missing_customer,
           count(customer_id) FILTER (NOT {HAS_CUSTOMER}) AS unreadable_customer,
           count(*) FILTER ({IS_CANCELLED}) AS cancelled,
           count(*) FILTER (quantity <= 0) AS non_positive_quantity,
           count(*) FILTER (unit_price <= 0) AS non_positive_price,
           count(*) - (
               SELECT count(*) FROM (SELECT DISTINCT {SOURCE_COLUMNS} FROM invoice_lines)
           ) AS duplicate
    FROM invoice_lines
) UNPIVOT (n_rows FOR check_name IN (COLUMNS(*)))"""

CLEANING_FUNNEL = f"""
SELECT last_day(loaded_at) AS load_month_end,
       CASE WHEN NOT {HAS_CUSTOMER} THEN 'no_customer'
            WHEN {IS_CANCELLED} THEN 'cancelled'
            WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
            WHEN coalesce(unit_price, 0) <= 0 THEN 'bad_price'
            ELSE 'kept' END AS outcome,
       count(*) AS n_lines,
       coalesce(sum(quantity * unit_price::DECIMAL(38, 4)), 0)::DOUBLE AS amount
FROM invoice_lines GROUP BY ALL"""

DUPLICATE_LINES = f"""
SELECT {SOURCE_COLUMNS}, count(*) AS n_copies,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM invoice_lines GROUP BY ALL HAVING n_copies > 1"""

UNUSUAL_LINES = f"""
WITH {LINES},
medians AS (
    SELECT description, median(quantity::DECIMAL(30, 1)) AS usual_quantity,
           median(unit_price::DECIMAL(30, 5)) AS usual_price
    FROM lines GROUP BY description
)
SELECT invoice_no, customer_id, description, invoice_ts, quantity, unit_price,
       usual_quantity::DOUBLE AS median_quantity, usual_price::DOUBLE AS median_price,
       quantity > 50 * usual_quantity AS odd_quantity, unit_price > 10 * usual_price AS odd_price
FROM lines JOIN medians USING (description) WHERE odd_quantity OR odd_price"""

TABLE_SHAPES = f"""
WITH {RECOMMENDER}
SELECT 'raw' AS stage, count(*) AS n_rows, 8::BIGINT AS n_cols FROM invoice_lines
UNION ALL SELECT 'clean', count(*), 8 FROM lines
UNION ALL SELECT 'interactions', count(DISTINCT description), count(DISTINCT customer_id) FROM owned
UNION ALL SELECT 'similarity', count(*), count(*) FROM catalog"""

PRODUCT_NAME_GROUPS = f"""
WITH RECURSIVE {LINES},
uses AS (
    SELECT description, stock_code, count(*) AS n
    FROM lines WHERE description IS NOT NULL GROUP BY ALL
),
labels(description, group_name) USING KEY (description) AS (
    SELECT DISTINCT description, description FROM uses
    UNION ALL
    SELECT description, min(offered)
    FROM (
        SELECT stock_code, min(group_name) AS offered
        FROM labels JOIN uses USING (description) GROUP BY ALL
    )
    JOIN uses USING (stock_code) JOIN recurring.labels USING (description)
    WHERE offered < group_name GROUP BY ALL
),
named AS (FROM uses JOIN labels USING (description)),
sizes AS (
    SELECT group_name, count(DISTINCT description) AS n_names, count(DISTINCT stock_code) AS n_codes
    FROM named GROUP BY ALL
)
SELECT description, group_name, n_names, n_codes, sum(n)::BIGINT AS n_lines
FROM named JOIN sizes USING (group_name) GROUP BY ALL"""
