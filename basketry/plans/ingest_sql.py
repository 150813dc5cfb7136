"""DuckDB statements of what the ingest jobs return, for testing them.

They run over the exports registered as views under their table names. The
date check mirrors the accepted forms: one- or two-digit month, day and hour,
a four-digit year, and a calendar date that exists.
"""

STACKED_LINES = """
SELECT invoice_no, stock_code, description, quantity, invoice_date,
       TRY_CAST(unit_price AS DECIMAL(18,4)) AS unit_price, customer_id, country,
       'retail_lines' AS source
FROM retail_lines
UNION ALL
SELECT invoice, stock_code, description, quantity, invoice_date,
       TRY_CAST(price AS DECIMAL(18,4)),
       CASE WHEN customer = floor(customer) THEN TRY_CAST(customer AS BIGINT) END,
       country, 'retail_lines_0910'
FROM retail_lines_0910
UNION ALL
SELECT invoice_no, stock_code, description, quantity, invoice_date,
       TRY_CAST(unit_price AS DECIMAL(18,4)), customer_id, country, 'retail_lines_1011'
FROM retail_lines_1011
"""

INVOICE_TS_EXPR = r"""
CASE WHEN regexp_full_match(invoice_date,
         '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
     THEN try_strptime(invoice_date, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S'])
END
"""

CLEAN_LINES_WITH_SOURCE = f"""
SELECT invoice_no, stock_code, description, quantity,
       {INVOICE_TS_EXPR} AS invoice_ts,
       unit_price, customer_id, country,
       CAST(quantity * unit_price AS DECIMAL(38,4)) AS total_amount, source
FROM ({STACKED_LINES}) s
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND unit_price IS NOT NULL
  AND customer_id IS NOT NULL AND country IS NOT NULL
  AND quantity > 0 AND unit_price > 0
"""

CLEAN_TRANSACTIONS = f"SELECT * EXCLUDE (source) FROM ({CLEAN_LINES_WITH_SOURCE}) c"

SOURCE_ROW_COUNTS = f"""
SELECT source, count(*) AS rows FROM ({STACKED_LINES}) s GROUP BY ROLLUP (source)
"""

CLEANING_FUNNEL = f"""
WITH f AS (
  SELECT *, (invoice_no IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
             AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND unit_price IS NOT NULL
             AND customer_id IS NOT NULL AND country IS NOT NULL) AS kept,
            {INVOICE_TS_EXPR} AS invoice_ts
  FROM ({STACKED_LINES}) s
), c AS (
  SELECT count(*) AS raw_rows,
         count(*) FILTER (WHERE kept) AS after_null_drop,
         count(*) FILTER (WHERE kept AND quantity > 0 AND unit_price > 0) AS after_sign_filter,
         count(*) FILTER (WHERE kept AND quantity > 0 AND unit_price > 0 AND invoice_ts IS NULL) AS null_timestamp
  FROM f
)
SELECT raw_rows, after_null_drop, after_sign_filter, null_timestamp,
       raw_rows - after_null_drop AS removed_nulls,
       after_null_drop - after_sign_filter AS removed_sign
FROM c
"""

INVOICE_TIMESTAMPS = f"""
SELECT invoice_no, invoice_date, {INVOICE_TS_EXPR} AS invoice_ts FROM ({STACKED_LINES}) s
"""

REJECTED_LINES = f"""
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, source,
       CASE WHEN invoice_no IS NULL OR stock_code IS NULL OR description IS NULL OR quantity IS NULL
                 OR invoice_date IS NULL OR unit_price IS NULL OR customer_id IS NULL OR country IS NULL
            THEN 'null' ELSE 'non_positive' END AS reason
FROM ({STACKED_LINES}) s
WHERE invoice_no IS NULL OR stock_code IS NULL OR description IS NULL OR quantity IS NULL
   OR invoice_date IS NULL OR unit_price IS NULL OR customer_id IS NULL OR country IS NULL
   OR quantity <= 0 OR unit_price <= 0
"""
