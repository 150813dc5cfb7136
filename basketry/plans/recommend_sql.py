"""DuckDB statements of what the rating jobs return, for testing them."""

from basketry.plans.ingest_sql import CLEAN_TRANSACTIONS

DISTINCT_INTERACTIONS = f"""
SELECT DISTINCT customer_id, stock_code, quantity FROM ({CLEAN_TRANSACTIONS}) c
"""

INTERACTION_RATINGS = f"""
SELECT customer_id, stock_code, count(*) AS rating FROM ({DISTINCT_INTERACTIONS}) t GROUP BY 1, 2
"""

CUSTOMER_INDEX = f"""
SELECT customer_id, triples,
       CAST(row_number() OVER (ORDER BY triples DESC, CAST(customer_id AS VARCHAR)) - 1 AS INT) AS user_idx
FROM (SELECT customer_id, count(*) AS triples FROM ({DISTINCT_INTERACTIONS}) t GROUP BY 1) c
"""

PRODUCT_INDEX = f"""
SELECT stock_code, triples,
       CAST(row_number() OVER (ORDER BY triples DESC, stock_code) - 1 AS INT) AS item_idx
FROM (SELECT stock_code, count(*) AS triples FROM ({DISTINCT_INTERACTIONS}) t GROUP BY 1) p
"""

RATING_TRAIN_TEST_SPLIT = f"""
SELECT customer_id, stock_code, rating,
       CASE WHEN CAST(concat('0x', substr(md5(concat_ws('|', '42', CAST(customer_id AS VARCHAR), stock_code)), 1, 8)) AS BIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM ({INTERACTION_RATINGS}) r
"""

BUILD_INTERACTION_RATINGS = f"""
SELECT u.user_idx, i.item_idx, r.rating
FROM ({INTERACTION_RATINGS}) r
JOIN ({CUSTOMER_INDEX}) u USING (customer_id)
JOIN ({PRODUCT_INDEX}) i USING (stock_code)
"""

MEAN_PREDICTOR_RMSE = f"""
WITH s AS ({RATING_TRAIN_TEST_SPLIT}),
tr AS (SELECT * FROM s WHERE split = 'train'),
te AS (SELECT * FROM s WHERE split = 'test'),
m AS (SELECT avg(rating) AS mean_rating FROM tr),
f AS (
  SELECT te.rating,
         customer_id IN (SELECT customer_id FROM tr) AND stock_code IN (SELECT stock_code FROM tr) AS known
  FROM te
)
SELECT m.mean_rating, count(*) AS test_pairs, count(*) FILTER (WHERE known) AS predicted_pairs,
       sqrt(avg((rating - m.mean_rating) ^ 2)) AS rmse_all,
       sqrt(avg((rating - m.mean_rating) ^ 2) FILTER (WHERE known)) AS rmse_predicted
FROM f, m GROUP BY m.mean_rating
"""

RECOMMENDATION_COVERAGE = f"""
WITH s AS ({RATING_TRAIN_TEST_SPLIT})
SELECT count(DISTINCT customer_id) AS indexed_customers,
       count(DISTINCT customer_id) FILTER (WHERE split = 'train') AS served_customers,
       count(DISTINCT customer_id) - count(DISTINCT customer_id) FILTER (WHERE split = 'train') AS unserved_customers
FROM s
"""
