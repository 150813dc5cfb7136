"""DuckDB statements of what the data-quality reports return, for testing them."""

from basketry.plans.ingest_sql import CLEAN_LINES_WITH_SOURCE, STACKED_LINES
from basketry.plans.streams_sql import CLEAN_SALES, DECODABLE_PAYLOAD, MESSAGE_TS_EXPR

_DECODED = f"""
WITH m AS (SELECT topic, "partition", "offset", key, value, "timestamp" AS arrived_at, decode(value) AS v
           FROM retail_messages),
p AS (SELECT *, v IS NOT NULL AND NOT coalesce({DECODABLE_PAYLOAD}, false) AS corrupt FROM m)
SELECT topic, "partition", "offset", key, value, arrived_at,
       CASE WHEN NOT corrupt THEN json_extract_string(v, '$.InvoiceDate') END AS invoice_date,
       CASE WHEN NOT corrupt THEN CAST(json_extract_string(v, '$.Quantity') AS BIGINT) END AS quantity,
       CASE WHEN NOT corrupt THEN CAST(json_extract_string(v, '$.UnitPrice') AS DECIMAL(18,4)) END AS unit_price
FROM p
"""

LATE_MESSAGE_REPORT = f"""
WITH d AS (
  SELECT *, floor(epoch_us(arrived_at) / 1000000) - floor(epoch_us({MESSAGE_TS_EXPR}) / 1000000) AS late
  FROM ({_DECODED}) x
)
SELECT topic, "partition", strftime(arrived_at, '%Y-%m-%d') AS arrival_day,
       count(*) AS messages, count(late) AS dated,
       count(*) FILTER (WHERE late > 3600) AS late_hour,
       count(*) FILTER (WHERE late > 86400) AS late_day,
       count(*) FILTER (WHERE late > 7 * 86400) AS late_week,
       max(late) / 3600 AS max_late_hours
FROM d GROUP BY 1, 2, 3
"""

PRODUCER_RETRY_REPORT = f"""
WITH d AS ({_DECODED}),
g AS (
  SELECT topic, "partition", count(*) AS copies, max(quantity * unit_price) AS amount
  FROM d WHERE value IS NOT NULL GROUP BY topic, "partition", key, value
),
r AS (
  SELECT topic, "partition", count(*) FILTER (WHERE copies > 1) AS repeated_payloads,
         sum(copies - 1) AS extra_copies,
         sum(CASE WHEN copies > 1 THEN (copies - 1) * amount END) AS extra_amount
  FROM g GROUP BY 1, 2
),
t AS (SELECT topic, "partition", count(*) AS messages FROM d GROUP BY 1, 2)
SELECT t.topic, t."partition", t.messages, coalesce(r.repeated_payloads, 0) AS repeated_payloads,
       CAST(coalesce(r.extra_copies, 0) AS BIGINT) AS extra_copies,
       CAST(coalesce(r.extra_amount, 0) AS DECIMAL(38,4)) AS extra_amount
FROM t LEFT JOIN r ON t.topic = r.topic AND t."partition" = r."partition"
"""

EXPORT_OVERLAP_REPORT = f"""
WITH s AS ({STACKED_LINES}),
per AS (
  SELECT source, invoice_no, count(*) AS lines,
         list_sort(list(concat_ws('|', coalesce(stock_code, '<null>'), coalesce(description, '<null>'),
                                  coalesce(CAST(quantity AS VARCHAR), '<null>'), coalesce(invoice_date, '<null>'),
                                  coalesce(CAST(unit_price AS VARCHAR), '<null>'), coalesce(CAST(customer_id AS VARCHAR), '<null>'),
                                  coalesce(country, '<null>')))) AS content
  FROM s GROUP BY 1, 2
),
across AS (
  SELECT invoice_no, count(*) AS sources, count(DISTINCT content) AS versions FROM per GROUP BY 1
)
SELECT source, count(*) AS invoices,
       count(*) FILTER (WHERE sources > 1) AS shared_invoices,
       count(*) FILTER (WHERE sources > 1 AND versions = 1) AS identical_shared_invoices,
       sum(CASE WHEN sources > 1 THEN lines ELSE 0 END) AS lines_in_shared_invoices
FROM per JOIN across USING (invoice_no) GROUP BY source
"""

SALES_COUNTED_ONCE = f"""
WITH sent AS (SELECT DISTINCT topic, key, value FROM retail_messages),
received AS (
  WITH retail_messages AS (SELECT topic, 0 AS "partition", 0 AS "offset", NULL::TIMESTAMP AS "timestamp", value FROM sent)
  {CLEAN_SALES}
),
lines AS (
  SELECT *, CASE source WHEN 'retail_lines' THEN 1 WHEN 'retail_lines_0910' THEN 2 ELSE 3 END AS place
  FROM ({CLEAN_LINES_WITH_SOURCE}) e
  UNION ALL SELECT *, 'retail_messages', 4 FROM received
),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY invoice_no, stock_code, quantity, unit_price, customer_id, source) AS copies FROM lines
)
SELECT * EXCLUDE (place, copies) FROM counted
QUALIFY place = first_value(place) OVER (
  PARTITION BY invoice_no, stock_code, quantity, unit_price, customer_id ORDER BY copies DESC, place)
"""
