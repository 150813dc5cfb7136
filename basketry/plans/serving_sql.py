"""DuckDB statements of what the serving jobs return, for testing them."""

from basketry.functions.numbers import WHITE_SPACE, digit_translation
from basketry.plans.ingest_sql import CLEAN_TRANSACTIONS

PRODUCT_ATTRIBUTES = f"""
SELECT stock_code, arg_min(description, k) AS description, arg_min(unit_price, k) AS unit_price,
       arg_min(country, k) AS country
FROM (
  SELECT *, struct_pack(undated := invoice_ts IS NULL, ts := invoice_ts, inv := invoice_no,
                        d := description, p := unit_price, c := country) AS k
  FROM ({CLEAN_TRANSACTIONS}) c
) t
GROUP BY stock_code
"""

_DIGITS_FROM, _DIGITS_TO = digit_translation()

PARSED_LOOKUPS = f"""
SELECT request_id, submitted_at, customer_text,
       CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS customer_id
FROM (
  SELECT *, translate(regexp_replace(customer_text, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g'),
                      '{_DIGITS_FROM}', '{_DIGITS_TO}') AS s
  FROM lookup_requests
) t
"""

LOOKUP_REQUEST_VALIDATION = f"""
WITH p AS ({PARSED_LOOKUPS}),
k AS (SELECT DISTINCT customer_id FROM ({CLEAN_TRANSACTIONS}) c)
SELECT request_id, p.customer_id,
       CASE WHEN p.customer_id IS NULL THEN 'invalid'
            WHEN k.customer_id IS NULL THEN 'unknown' ELSE 'valid' END AS status
FROM p LEFT JOIN k ON p.customer_id = k.customer_id
"""
