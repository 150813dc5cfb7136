"""DuckDB statements of what the analysis jobs return, for testing them.

Quartiles use the integer rule ``1 + #{k : 4 (r - 1) > k (n - 1)}`` on SQL
ranks, the same rule the Spark jobs use.
"""

from basketry.plans.ingest_sql import CLEAN_TRANSACTIONS, INVOICE_TS_EXPR, STACKED_LINES

RFM_METRICS = f"""
WITH clean AS ({CLEAN_TRANSACTIONS}),
per AS (
  SELECT customer_id, max(invoice_ts) AS last_ts, count(DISTINCT invoice_no) AS frequency,
         sum(total_amount) AS monetary
  FROM clean GROUP BY customer_id
)
SELECT customer_id,
       (epoch_us((SELECT max(last_ts) FROM per)) - epoch_us(last_ts)) // 86400000000 AS recency,
       frequency, CAST(monetary AS DECIMAL(38,4)) AS monetary
FROM per
"""

FREQUENCY_RANK = f"""
SELECT customer_id, frequency,
       row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank
FROM ({RFM_METRICS}) m
"""

RFM_CUSTOMER_SCORING = f"""
WITH m AS ({RFM_METRICS}),
r AS (
  SELECT m.*,
         CASE WHEN recency IS NOT NULL THEN rank() OVER (ORDER BY recency) END AS rr,
         count(recency) OVER () AS nr,
         row_number() OVER (ORDER BY frequency, customer_id) AS fr,
         count(*) OVER () AS nf,
         rank() OVER (ORDER BY monetary) AS mr,
         count(monetary) OVER () AS nm
  FROM m
),
s AS (
  SELECT customer_id, recency, frequency, monetary,
         CAST(5 - (1 + CAST(4*(rr-1) > (nr-1) AS INT) + CAST(4*(rr-1) > 2*(nr-1) AS INT) + CAST(4*(rr-1) > 3*(nr-1) AS INT)) AS INT) AS r_score,
         CAST(1 + CAST(4*(fr-1) > (nf-1) AS INT) + CAST(4*(fr-1) > 2*(nf-1) AS INT) + CAST(4*(fr-1) > 3*(nf-1) AS INT) AS INT) AS f_score,
         CAST(1 + CAST(4*(mr-1) > (nm-1) AS INT) + CAST(4*(mr-1) > 2*(nm-1) AS INT) + CAST(4*(mr-1) > 3*(nm-1) AS INT) AS INT) AS m_score
  FROM r
)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_segment,
       CAST(r_score + f_score + m_score AS INT) AS rfm_score
FROM s
"""

RFM_QUARTILE_SCORES = f"""
SELECT customer_id, r_score, f_score, m_score FROM ({RFM_CUSTOMER_SCORING}) s
"""

RFM_SCORE_HISTOGRAM = f"""
WITH s AS (SELECT rfm_score FROM ({RFM_CUSTOMER_SCORING}) x WHERE rfm_score IS NOT NULL),
b AS (
  SELECT CASE WHEN max(rfm_score) > min(rfm_score) THEN CAST(min(rfm_score) AS DOUBLE) ELSE min(rfm_score) - 0.5 END AS lo,
         CASE WHEN max(rfm_score) > min(rfm_score) THEN CAST(max(rfm_score) AS DOUBLE) ELSE min(rfm_score) + 0.5 END AS hi
  FROM s HAVING count(*) > 0
),
c AS (
  SELECT CAST(least(11, floor((rfm_score - lo) * 12 / (hi - lo))) AS INT) AS bin, count(*) AS customers
  FROM s, b GROUP BY 1
)
SELECT CAST(g.bin AS INT) AS bin, lo + g.bin * (hi - lo) / 12 AS bin_start, lo + (g.bin + 1) * (hi - lo) / 12 AS bin_end,
       coalesce(c.customers, 0) AS customers
FROM range(12) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
"""

RFM_SEGMENT_SUMMARY = f"""
SELECT rfm_segment, count(*) AS customers, CAST(sum(monetary) AS DECIMAL(38,4)) AS monetary,
       avg(recency) AS avg_recency, avg(frequency) AS avg_frequency
FROM ({RFM_CUSTOMER_SCORING}) s GROUP BY rfm_segment
"""

VIP_CUSTOMERS = f"""
SELECT customer_id, rfm_score FROM ({RFM_CUSTOMER_SCORING}) s
ORDER BY rfm_score DESC NULLS LAST, customer_id LIMIT 10
"""

TOP_PRODUCTS_BY_LINES = f"""
SELECT stock_code, count(*) AS lines FROM ({CLEAN_TRANSACTIONS}) c
GROUP BY stock_code ORDER BY lines DESC, stock_code LIMIT 10
"""

MONTHLY_REVENUE = f"""
SELECT strftime(invoice_ts, '%Y-%m') AS month, CAST(sum(total_amount) AS DECIMAL(38,4)) AS total_sales
FROM ({CLEAN_TRANSACTIONS}) c WHERE invoice_ts IS NOT NULL GROUP BY 1
"""

COHORT_RETENTION = f"""
WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', invoice_ts) AS month FROM ({CLEAN_TRANSACTIONS}) c WHERE year(invoice_ts) > 1900
),
joined AS (SELECT customer_id, min(month) AS first FROM active GROUP BY 1),
sizes AS (SELECT first, count(*) AS cohort_size FROM joined GROUP BY 1)
SELECT strftime(first, '%Y-%m') AS cohort_month, CAST(datediff('month', first, month) AS INTEGER) AS months_since,
       cohort_size, count(*) AS customers, count(*) / cohort_size AS retention
FROM active JOIN joined USING (customer_id) JOIN sizes USING (first)
GROUP BY first, month, cohort_size
"""

NET_SALES = f"""
WITH lines AS (
  SELECT *, {INVOICE_TS_EXPR} AS ts FROM ({STACKED_LINES}) s
  WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL
    AND invoice_date IS NOT NULL AND unit_price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL
),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY invoice_no, stock_code, quantity, unit_price, customer_id, source) AS copies FROM lines
),
once AS (
  SELECT * FROM counted
  QUALIFY source = first_value(source) OVER (
    PARTITION BY invoice_no, stock_code, quantity, unit_price, customer_id ORDER BY copies DESC, source)
),
changes AS (
  SELECT *, quantity < 0 AS cancels, CASE WHEN year(ts) > 1900 THEN ts END AS sold
  FROM once WHERE unit_price > 0 AND (quantity > 0 OR quantity < 0 AND invoice_no LIKE 'C%')
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, stock_code
    ORDER BY CASE WHEN sold IS NOT NULL THEN 1 WHEN cancels THEN 2 ELSE 0 END, sold, cancels, unit_price DESC) AS place
  FROM changes
),
summed AS (SELECT *, sum(quantity) OVER (PARTITION BY customer_id, stock_code ORDER BY place) AS balance FROM placed),
low AS (SELECT *, least(0, min(balance) OVER (PARTITION BY customer_id, stock_code ORDER BY place)) AS lowest FROM summed),
matched AS (
  SELECT *, coalesce(lag(lowest) OVER (PARTITION BY customer_id, stock_code ORDER BY place), 0) - lowest AS unmatched FROM low
),
sums AS (
  SELECT customer_id, stock_code,
         coalesce(sum(quantity * unit_price) FILTER (WHERE NOT cancels), 0) AS gross,
         coalesce(sum((-quantity - unmatched) * unit_price) FILTER (WHERE cancels), 0) AS cancelled,
         sum(unmatched) AS unmatched
  FROM matched GROUP BY 1, 2
)
SELECT customer_id, stock_code, CAST(gross AS DECIMAL(38,4)) AS gross_sales, CAST(cancelled AS DECIMAL(38,4)) AS cancelled_sales,
       CAST(gross - cancelled AS DECIMAL(38,4)) AS net_sales, CAST(unmatched AS BIGINT) AS unmatched_units
FROM sums
"""

BOUGHT_TOGETHER = f"""
WITH baskets AS (SELECT DISTINCT invoice_no, stock_code FROM ({CLEAN_TRANSACTIONS}) c),
own AS (SELECT stock_code, count(*) AS baskets FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.stock_code, b.stock_code AS companion_code, count(*) AS invoices
  FROM baskets a JOIN baskets b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code GROUP BY 1, 2
)
SELECT stock_code, CAST(row_number() OVER (PARTITION BY stock_code ORDER BY invoices DESC, companion_code) AS INTEGER) AS rank,
       companion_code, invoices, invoices / baskets AS confidence
FROM pairs JOIN own USING (stock_code) QUALIFY rank <= 10
"""

SEGMENT_MOVEMENT = f"""
WITH clean AS (SELECT *, strftime(invoice_ts, '%Y-%m') AS month FROM ({CLEAN_TRANSACTIONS}) c WHERE year(invoice_ts) > 1900),
months AS (SELECT month, row_number() OVER (ORDER BY month) AS number, max(max(invoice_ts)) OVER (ORDER BY month) AS latest FROM clean GROUP BY month),
m AS (
  SELECT number, months.month, customer_id, (epoch_us(any_value(latest)) - epoch_us(max(invoice_ts))) // 86400000000 AS recency,
         count(DISTINCT invoice_no) AS frequency, sum(total_amount) AS monetary
  FROM months JOIN clean ON clean.month <= months.month GROUP BY ALL
),
r AS (
  SELECT *, 4 * (rank() OVER (PARTITION BY number ORDER BY recency) - 1) AS rr, count(*) OVER (PARTITION BY number) - 1 AS n,
         4 * (row_number() OVER (PARTITION BY number ORDER BY frequency, customer_id) - 1) AS fr,
         4 * (rank() OVER (PARTITION BY number ORDER BY monetary) - 1) AS mr
  FROM m
),
s AS (
  SELECT number, month, customer_id,
         concat(4 - (rr > n)::INT - (rr > 2 * n)::INT - (rr > 3 * n)::INT, 1 + (fr > n)::INT + (fr > 2 * n)::INT + (fr > 3 * n)::INT,
                1 + (mr > n)::INT + (mr > 2 * n)::INT + (mr > 3 * n)::INT) AS segment
  FROM r
)
SELECT s.month, b.segment AS from_segment, s.segment AS to_segment, count(*) AS customers
FROM s LEFT JOIN s b ON b.customer_id = s.customer_id AND b.number = s.number - 1 GROUP BY ALL
"""
