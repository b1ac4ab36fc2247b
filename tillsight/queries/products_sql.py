"""DuckDB reference SQL for the product queries."""

from tillsight.queries.inputs_sql import (
    CUSTOMER_NUMBER,
    HAS_CUSTOMER,
    LINES,
    PRODUCT_ANSWERS,
    RECOMMENDER,
    SEGMENTED,
    recommender_ctes,
)


def _normalize_name_sql(column: str) -> str:
    return f"regexp_replace(trim(lower(nfc_normalize({column})), ' '), ' +', ' ', 'g')"


PRODUCT_CATALOG = f"""
WITH {RECOMMENDER}
SELECT description, popularity_rank, row_number() OVER (ORDER BY description) AS name_rank,
       n_lines, n_buyers
FROM catalog"""

ITEM_CUSTOMER_MATRIX = f"""
WITH {RECOMMENDER}
SELECT description, customer_id, avg(quantity) AS avg_quantity, count(*) AS n_lines
FROM lines SEMI JOIN catalog USING (description) GROUP BY ALL"""

ITEM_SIMILARITY = f"""
WITH {RECOMMENDER}
SELECT item, neighbor, co_buyers, similarity FROM pairs WHERE co_buyers > 0"""

SIMILAR_ITEMS = f"""
WITH {RECOMMENDER}
SELECT item, rank, neighbor, similarity
FROM lists WHERE item = (SELECT min(description) FROM catalog)"""

SIMILARITY_GRID = f"""
WITH {LINES}, {recommender_ctes("lines", limit="LIMIT 20")}
SELECT item, neighbor, item_rank, neighbor_rank, similarity FROM pairs"""

BUILD_RECOMMENDATIONS = (
    f"WITH {RECOMMENDER} SELECT item, rank, neighbor, similarity FROM lists"
)

REFRESH_RECOMMENDATIONS = f"""
WITH {RECOMMENDER},
old_lines AS (FROM lines WHERE loaded_at < TIMESTAMP '2023-12-01'),
{recommender_ctes("old_lines", prefix="old_")}
SELECT item, rank,
       CASE WHEN o.neighbor IS NULL THEN 'insert'
            WHEN n.neighbor IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.neighbor AS old_neighbor, n.neighbor AS new_neighbor, n.similarity AS new_similarity
FROM old_lists o FULL JOIN lists n USING (item, rank)
WHERE o.neighbor IS DISTINCT FROM n.neighbor"""

LOOKUP_RECOMMENDATIONS = f"""
WITH {PRODUCT_ANSWERS}
SELECT * EXCLUDE (requested_at) FROM product_answers"""

UNANSWERED_REQUESTS = f"""
WITH {PRODUCT_ANSWERS},
missed AS (
    SELECT item, count(DISTINCT request_id) AS n_requests, max(requested_at) AS last_requested_at,
           arg_min(description, popularity_rank) AS suggestion
    FROM product_answers
    LEFT JOIN catalog ON {_normalize_name_sql("item")} = {_normalize_name_sql("description")}
    WHERE status = 'not_found' GROUP BY item
)
SELECT *, CASE
    WHEN item IN (SELECT description FROM lines) THEN 'sold_without_list'
    WHEN suggestion IS NOT NULL THEN 'misspelled'
    ELSE 'unknown'
END AS reason
FROM missed"""

RECOMMENDATION_EXPOSURE = f"""
WITH {PRODUCT_ANSWERS}
SELECT description, popularity_rank,
       (SELECT count(*) FROM lists WHERE neighbor = description) AS n_lists,
       (SELECT count(*) FROM product_answers WHERE neighbor = description) AS n_shown
FROM catalog"""

JACCARD_RECOMMENDATIONS = f"""
WITH {RECOMMENDER},
jaccard AS (
    SELECT item, neighbor, co_buyers / (buyers_a + buyers_b - co_buyers) AS ratio,
           row_number() OVER (PARTITION BY item_rank ORDER BY ratio DESC, neighbor) AS place
    FROM pairs WHERE item_rank != neighbor_rank QUALIFY place <= 5
)
SELECT item, place AS rank, neighbor, ratio AS similarity, lists.rank AS cosine_rank
FROM jaccard LEFT JOIN lists USING (item, neighbor)"""

QUANTITY_WEIGHTED_RECOMMENDATIONS = f"""
WITH unit_vectors AS (
    SELECT description, customer_id,
           avg_quantity / sqrt(sum(avg_quantity ** 2) OVER (PARTITION BY description)) AS weight
    FROM ({ITEM_CUSTOMER_MATRIX})
),
cosines AS (
    SELECT a.description AS item, b.description AS neighbor, sum(a.weight * b.weight) AS similarity
    FROM unit_vectors a JOIN unit_vectors b USING (customer_id) WHERE item != neighbor GROUP BY ALL
)
SELECT item,
       row_number() OVER (PARTITION BY item ORDER BY round(similarity, 9) DESC, neighbor) AS rank,
       neighbor, similarity
FROM cosines QUALIFY rank <= 5"""

SEGMENT_RECOMMENDATIONS = f"""
WITH {SEGMENTED}, {recommender_ctes("lines")},
cells AS (
    SELECT segment, customer_id, description,
           count(*) OVER (PARTITION BY segment, description) AS buyers
    FROM owned JOIN segmented USING (customer_id) WHERE segment IS NOT NULL
),
shared AS (
    SELECT a.segment, a.description AS item, b.description AS neighbor, a.buyers AS buyers_a,
           b.buyers AS buyers_b, count(*) AS n
    FROM cells a JOIN cells b USING (customer_id) WHERE item != neighbor GROUP BY ALL
)
SELECT segment, item, row_number() OVER best_first AS rank, neighbor,
       n / sqrt(buyers_a * buyers_b) AS similarity
FROM shared
WINDOW best_first AS (PARTITION BY segment, item ORDER BY n * n / buyers_b DESC, neighbor)
QUALIFY rank <= 5"""

CUSTOMER_RECOMMENDATIONS = f"""
WITH {RECOMMENDER},
votes AS (
    SELECT customer_id, neighbor AS description, similarity::DECIMAL(18, 15)::DECIMAL(7, 6) AS vote
    FROM owned JOIN lists ON owned.description = item WHERE similarity > 0
),
candidates AS (
    SELECT customer_id, description, sum(vote) AS total, count(*) AS n_sources
    FROM votes ANTI JOIN owned USING (customer_id, description) GROUP BY ALL
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY total DESC, description) AS rank,
       description, total::DOUBLE AS score, n_sources
FROM candidates QUALIFY rank <= 5"""

WIN_BACK_LIST = f"""
WITH {SEGMENTED}, {recommender_ctes("lines")},
favourites AS (
    SELECT customer_id, description AS favourite
    FROM lines SEMI JOIN catalog USING (description) GROUP BY customer_id, description
    WINDOW most_first AS (PARTITION BY customer_id ORDER BY sum(quantity) DESC, description)
    QUALIFY row_number() OVER most_first = 1
),
related AS (
    SELECT customer_id, rank, neighbor AS description
    FROM favourites JOIN lists ON favourite = item WHERE similarity > 0
),
offers AS (
    SELECT customer_id, arg_min(description, rank) AS offer
    FROM related ANTI JOIN lines USING (customer_id, description) GROUP BY ALL
)
SELECT customer_id, row_number() OVER (ORDER BY segmented.monetary DESC, customer_id) AS priority,
       recency, monetary::DOUBLE AS monetary, favourite, offer
FROM segmented LEFT JOIN favourites USING (customer_id) LEFT JOIN offers USING (customer_id)
WHERE segment = 'At-Risk'"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE {RECOMMENDER},
links AS (
    SELECT a.item, a.neighbor
    FROM lists a JOIN lists b ON a.item = b.neighbor AND a.neighbor = b.item WHERE a.similarity > 0
),
reached AS (
    SELECT description, description AS other FROM catalog
    UNION SELECT description, neighbor FROM reached JOIN links ON other = item
)
SELECT description, min(other) AS family, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE item = description) AS n_links
FROM reached GROUP BY description"""

RECOMMENDATION_BACKTEST = f"""
WITH {LINES},
cutoff AS (SELECT max(invoice_ts) - INTERVAL 90 DAY FROM lines),
past AS (FROM lines WHERE invoice_ts <= (FROM cutoff)),
{recommender_ctes("past")},
baskets AS (
    SELECT list(DISTINCT description) AS basket
    FROM lines
    WHERE invoice_ts > (FROM cutoff) AND invoice_no IS NOT NULL AND description IS NOT NULL
    GROUP BY customer_id, invoice_no HAVING len(basket) >= 2
),
suggestions AS (
    SELECT description, 'similar' AS method,
           (SELECT list(neighbor ORDER BY rank) FROM lists WHERE item = description) AS suggested
    FROM catalog
    UNION ALL
    SELECT description, 'popular', (
        SELECT list(other.description ORDER BY other.popularity_rank) FROM catalog other
        WHERE other.popularity_rank <= 6 AND other.description != catalog.description
    )
    FROM catalog
),
cases AS (
    SELECT method, [k FOR k IN range(1, 6) IF list_has_any(basket, suggested[:k])] AS hits
    FROM (SELECT basket, unnest(basket) AS description FROM baskets)
    JOIN suggestions USING (description)
)
SELECT method, k, count(hits) AS n_cases, count(*) FILTER (list_contains(hits, k)) AS n_hits,
       n_hits / nullif(n_cases, 0) AS hit_rate
FROM (SELECT method, unnest(range(1, 6)) AS k FROM (VALUES ('similar'), ('popular')) t(method))
LEFT JOIN cases USING (method) GROUP BY method, k"""

RECOMMENDATIONS_ALL_PRODUCTS = f"""
WITH {LINES}, {recommender_ctes("lines", limit="")}
SELECT item, rank, neighbor, co_buyers, similarity FROM lists"""

BOUGHT_TOGETHER = f"""
WITH {LINES},
cells AS (
    SELECT *, count(*) OVER (PARTITION BY description) AS holding
    FROM (
        SELECT DISTINCT customer_id, invoice_no, description
        FROM lines WHERE invoice_no IS NOT NULL AND description IS NOT NULL
    )
),
together AS (
    SELECT a.description AS item_a, b.description AS item_b, a.holding AS with_a,
           b.holding AS with_b, count(*) AS n_baskets
    FROM cells a JOIN cells b USING (customer_id, invoice_no) WHERE item_a < item_b GROUP BY ALL
),
n_all AS (SELECT count(DISTINCT (customer_id, invoice_no)) FROM cells)
SELECT item_a, item_b, n_baskets, n_baskets / with_a AS confidence_ab,
       n_baskets / with_b AS confidence_ba, confidence_ab / (with_b / (FROM n_all)) AS lift
FROM together WHERE n_baskets >= 3"""

APPROX_SIMILAR_PAIRS = f"""
WITH {LINES}, {recommender_ctes("lines", limit="")}
SELECT item AS item_a, neighbor AS item_b, buyers_a, buyers_b, similarity
FROM pairs
WHERE item < neighbor AND least(buyers_a, buyers_b) >= 5
  AND co_buyers * co_buyers >= 0.3 * 0.3 * buyers_a * buyers_b"""

SERVE_FULL_ASSORTMENT = f"""
WITH {LINES}, {recommender_ctes("lines", limit="", length=10)}
SELECT request_id, coalesce(rank, 0) AS rank, r.item,
       CASE WHEN coalesce(r.item, '') = '' THEN 'empty_request'
            WHEN neighbor IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       neighbor, similarity
FROM (SELECT DISTINCT * FROM product_requests) r
LEFT JOIN lists ON nullif(r.item, '') = lists.item"""

RECOMMENDATION_CONVERSION = f"""
WITH {LINES},
known AS (FROM lines WHERE loaded_at < (SELECT min(requested_at) FROM product_requests)),
{recommender_ctes("known")},
accounts AS (
    SELECT request_id, {CUSTOMER_NUMBER} AS account FROM request_customers WHERE {HAS_CUSTOMER}
),
shown AS (
    SELECT item, rank, neighbor, account, EXISTS (
        FROM lines WHERE customer_id = account AND description = neighbor
          AND invoice_ts > requested_at AND invoice_ts <= requested_at + INTERVAL 168 HOUR
    ) AS converts
    FROM (SELECT DISTINCT * FROM product_requests WHERE item != '')
    JOIN lists USING (item) LEFT JOIN accounts USING (request_id)
)
SELECT item, rank, neighbor, count(*) AS n_shown, count(account) AS n_identified,
       count(*) FILTER (converts) AS n_converted,
       n_converted / nullif(n_identified, 0) AS conversion_rate
FROM shown GROUP BY item, rank, neighbor"""
