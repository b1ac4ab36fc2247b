"""DuckDB reference SQL for the sales queries."""

from tillsight.queries.inputs_sql import LINES, histograms_sql, month_spine_sql

TOP_COUNTRIES = f"""
WITH {LINES}
SELECT row_number() OVER (ORDER BY count(*) DESC, country) AS rank, country, count(*) AS n_lines
FROM lines WHERE country IS NOT NULL GROUP BY country QUALIFY rank <= 10"""

TOP_PRODUCTS = f"""
WITH {LINES}
SELECT row_number() OVER (ORDER BY sum(lines.quantity) DESC, description) AS rank, description,
       sum(lines.quantity)::BIGINT AS quantity
FROM lines WHERE description IS NOT NULL GROUP BY description QUALIFY rank <= 10"""

MONTHLY_REVENUE = f"""
WITH {LINES}
SELECT month_end, coalesce(sum(line_total), 0)::DOUBLE AS revenue
FROM ({month_spine_sql("lines")}) LEFT JOIN lines ON last_day(invoice_ts) = month_end GROUP BY ALL"""

COUNTRY_SALES = f"""
WITH {LINES}
SELECT country, count(*) AS n_lines, count(DISTINCT invoice_no) AS n_invoices,
       count(DISTINCT customer_id) AS n_customers, sum(line_total)::DOUBLE AS revenue,
       count(*) / sum(count(*)) OVER () AS line_share
FROM lines WHERE country IS NOT NULL GROUP BY country"""

QUANTITY_BY_PRODUCT = f"""
WITH {LINES}
SELECT description, sum(quantity)::BIGINT AS quantity, count(*) AS n_lines,
       sum(line_total)::DOUBLE AS revenue
FROM lines WHERE description IS NOT NULL GROUP BY ALL"""

INVOICE_VALUE_HISTOGRAM = f"""
WITH {LINES},
invoices AS (
    SELECT 'invoice' AS feature, sum(line_total) AS value
    FROM lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no
)
SELECT bin, lo, hi, n AS n_invoices FROM ({histograms_sql("invoices")})"""

PRODUCT_MONTHLY_DEMAND = f"""
WITH {LINES},
sold AS (
    SELECT description, last_day(invoice_ts) AS month_end, sum(quantity) AS units
    FROM lines WHERE description IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY ALL
),
spans AS (
    SELECT description, min(month_end) AS first_month, max(month_end) AS last_month
    FROM sold GROUP BY ALL
),
series AS (
    SELECT description, month_end, coalesce(units, 0)::BIGINT AS quantity
    FROM spans JOIN ({month_spine_sql("lines")}) ON month_end BETWEEN first_month AND last_month
    LEFT JOIN sold USING (description, month_end)
)
SELECT *, avg(quantity) OVER (months ROWS 2 PRECEDING) AS avg_quantity_3m,
       quantity - lag(quantity) OVER months AS quantity_change
FROM series WINDOW months AS (PARTITION BY description ORDER BY month_end)"""

RESTATE_MONTHLY_REVENUE = f"""
WITH {LINES},
loads AS (
    SELECT last_day(invoice_ts) AS month_end, last_day(loaded_at) AS load_month_end,
           sum(line_total) AS added
    FROM lines WHERE invoice_ts IS NOT NULL GROUP BY ALL
)
SELECT month_end, load_month_end, added::DOUBLE AS revenue_added,
       (sum(added) OVER so_far)::DOUBLE AS revenue_to_date, load_month_end > month_end AS is_late
FROM loads WINDOW so_far AS (PARTITION BY month_end ORDER BY load_month_end)"""

# Exact counts that `approx_active_customers` estimates.
EXACT_ACTIVE_CUSTOMERS = f"""
WITH {LINES},
periods AS (
    SELECT *, unnest([strftime(invoice_ts, '%Y-%m'), strftime(invoice_ts, '%Y'), 'all']) AS period
    FROM lines WHERE country IS NOT NULL AND invoice_ts IS NOT NULL
)
SELECT country, period, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT invoice_no) AS n_invoices
FROM periods GROUP BY ALL"""

PRICE_ELASTICITY = f"""
WITH {LINES},
points AS (
    SELECT description, date_trunc('week', invoice_ts) AS week,
           median(unit_price::DECIMAL(20, 5))::DOUBLE AS price,
           sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY week) AS demand
    FROM lines WHERE description IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY description, week
),
fits AS (
    SELECT description, count(*) AS n_weeks, min(price) AS min_price, max(price) AS max_price,
           if(min(demand) < max(demand), regr_slope(ln(demand), ln(price)), 0) AS slope,
           if(min(demand) < max(demand), corr(ln(demand), ln(price)) ** 2, 0) AS fit
    FROM points GROUP BY description
)
SELECT * EXCLUDE (slope, fit),
       if(n_weeks >= 3 AND min_price < max_price, slope, NULL) AS elasticity,
       if(n_weeks >= 3 AND min_price < max_price, fit, NULL) AS r_squared
FROM fits"""
