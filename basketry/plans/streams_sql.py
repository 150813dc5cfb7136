"""DuckDB statements of what the message and streaming jobs return, for testing them.

A stream read from the earliest offset and drained ends with the same
tables as a batch over the captured topic, so the statements are batch
queries over ``retail_messages``.
"""

from basketry.plans.ingest_sql import CLEAN_TRANSACTIONS

# True when the payload v is one JSON object whose numeric fields hold numbers.
DECODABLE_PAYLOAD = """
  CASE WHEN json_valid(v) THEN
    CASE WHEN json_type(v) = 'OBJECT' THEN
      coalesce(json_type(v, '$.Quantity') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
      AND coalesce(json_type(v, '$.UnitPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
      AND coalesce(json_type(v, '$.TotalAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    ELSE false END
  ELSE false END
"""

DECODE_TRANSACTION_MESSAGES = f"""
WITH m AS (SELECT topic, "partition", "offset", "timestamp", decode(value) AS v FROM retail_messages),
p AS (SELECT *, v IS NOT NULL AND NOT coalesce({DECODABLE_PAYLOAD}, false) AS corrupt FROM m),
d AS (
  SELECT topic, "partition", "offset",
         CASE WHEN NOT corrupt THEN json_extract_string(v, '$.InvoiceNo') END AS invoice_no,
         CASE WHEN NOT corrupt THEN json_extract_string(v, '$.StockCode') END AS stock_code,
         CASE WHEN NOT corrupt THEN json_extract_string(v, '$.Description') END AS description,
         CASE WHEN NOT corrupt THEN CAST(json_extract_string(v, '$.Quantity') AS BIGINT) END AS quantity,
         CASE WHEN NOT corrupt THEN json_extract_string(v, '$.InvoiceDate') END AS invoice_date,
         CASE WHEN NOT corrupt THEN CAST(json_extract_string(v, '$.UnitPrice') AS DECIMAL(18,4)) END AS unit_price,
         CASE WHEN NOT corrupt THEN TRY_CAST(json_extract_string(v, '$.CustomerID') AS DECIMAL(38,6)) END AS cid,
         CASE WHEN NOT corrupt THEN json_extract_string(v, '$.Country') END AS country,
         CASE WHEN NOT corrupt THEN CAST(json_extract_string(v, '$.TotalAmount') AS DECIMAL(38,4)) END AS total_amount,
         CASE WHEN corrupt THEN v END AS corrupt_record,
         "timestamp" AS arrived_at
  FROM p
)
SELECT topic, "partition", "offset", invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       CASE WHEN cid = floor(cid) THEN CAST(cid AS BIGINT) END AS customer_id,
       country, total_amount, corrupt_record
FROM d
"""

QUARANTINE_CORRUPT_MESSAGES = f"""
WITH m AS (SELECT topic, "partition", "offset", "timestamp", decode(value) AS v FROM retail_messages)
SELECT topic, "partition", "offset", v AS payload, "timestamp" AS arrived_at
FROM m WHERE v IS NOT NULL AND NOT coalesce({DECODABLE_PAYLOAD}, false)
"""

MESSAGE_TS_EXPR = r"""
CASE
  WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?(Z|[+-][0-9]{2}:[0-9]{2})?')
    THEN CAST(TRY_CAST(invoice_date AS TIMESTAMPTZ) AS TIMESTAMP)
  WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
    THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
END
"""

LOAD_STORED_TRANSACTIONS = f"""
SELECT invoice_no, stock_code, description, quantity, {MESSAGE_TS_EXPR} AS invoice_ts,
       unit_price, customer_id, country, total_amount
FROM ({DECODE_TRANSACTION_MESSAGES}) d
WHERE corrupt_record IS NULL
  AND coalesce(invoice_no, stock_code, description, CAST(quantity AS VARCHAR), invoice_date,
               CAST(unit_price AS VARCHAR), CAST(customer_id AS VARCHAR), country, CAST(total_amount AS VARCHAR)) IS NOT NULL
"""

CLEAN_SALES = f"""
SELECT invoice_no, stock_code, description, quantity, {MESSAGE_TS_EXPR} AS invoice_ts, unit_price, customer_id, country,
       CAST(quantity * unit_price AS DECIMAL(38,4)) AS total_amount
FROM ({DECODE_TRANSACTION_MESSAGES}) d
WHERE corrupt_record IS NULL AND invoice_no IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND unit_price IS NOT NULL AND customer_id IS NOT NULL
  AND country IS NOT NULL AND quantity > 0 AND unit_price > 0
"""

STREAM_LINES = f"SELECT invoice_no, stock_code, customer_id, invoice_ts, total_amount AS amount FROM ({CLEAN_SALES}) s"

STREAMING_MONTHLY_REVENUE = f"""
SELECT strftime(invoice_ts, '%Y-%m') AS month, CAST(sum(amount) AS DECIMAL(38,4)) AS total_sales
FROM ({STREAM_LINES}) s WHERE invoice_ts IS NOT NULL GROUP BY 1
"""

REVENUE_WITHOUT_RETRIES = f"""
WITH sent AS (SELECT DISTINCT topic, key, value FROM retail_messages),
lines AS (
  WITH retail_messages AS (SELECT topic, 0 AS "partition", 0 AS "offset", NULL::TIMESTAMP AS "timestamp", value FROM sent)
  {STREAM_LINES}
)
SELECT strftime(invoice_ts, '%Y-%m') AS month, count(*) AS lines, CAST(sum(amount) AS DECIMAL(38,4)) AS total_sales
FROM lines WHERE invoice_ts IS NOT NULL GROUP BY 1
"""

STREAMING_TOP_PRODUCTS = f"""
SELECT stock_code, count(*) AS lines FROM ({STREAM_LINES}) s GROUP BY 1 ORDER BY lines DESC, stock_code LIMIT 10
"""

STREAMING_RFM_METRICS = f"""
WITH s AS ({STREAM_LINES}),
c AS (
  SELECT customer_id, max(invoice_ts) AS last_purchase, count(DISTINCT invoice_no) AS frequency,
         CAST(sum(amount) AS DECIMAL(38,4)) AS monetary
  FROM s GROUP BY 1
)
SELECT customer_id, last_purchase, frequency, monetary,
       (epoch_us((SELECT max(invoice_ts) FROM s)) - epoch_us(last_purchase)) // 86400000000 AS recency
FROM c
"""

ENCODE_TRANSACTION_MESSAGES = f"""
SELECT invoice_no AS key,
       json_object('InvoiceNo', invoice_no, 'StockCode', stock_code, 'Description', description,
                   'Quantity', quantity, 'InvoiceDate', strftime(invoice_ts, '%Y-%m-%dT%H:%M:%S.%gZ'),
                   'UnitPrice', unit_price, 'CustomerID', customer_id, 'Country', country,
                   'TotalAmount', total_amount) AS value
FROM ({CLEAN_TRANSACTIONS}) c
"""
