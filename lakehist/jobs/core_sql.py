"""DuckDB SQL that states what the jobs of the core layer return."""

CORE_CUSTOMER_DIMENSION_SQL = r"""
WITH feed AS (
  SELECT * EXCLUDE (__data_loaded_at, __source_name, __entity_name), max(__data_loaded_at) AS loaded
  FROM customer_feed WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY ALL),
tidy AS (
  SELECT * REPLACE (nullif(signup_date, DATE '0001-01-01') AS signup_date), coalesce(deleted_at <= TIMESTAMP '2024-07-01', false) AS is_deleted,
    row_number() OVER (PARTITION BY customer_id ORDER BY updated_at, loaded, coalesce(deleted_at <= TIMESTAMP '2024-07-01', false),
      customer_code NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, company NULLS FIRST, city NULLS FIRST,
      country NULLS FIRST, phone_1 NULLS FIRST, phone_2 NULLS FIRST, email NULLS FIRST, website NULLS FIRST,
      feed.signup_date NULLS FIRST, segment NULLS FIRST, feed.credit_limit NULLS FIRST, loyalty_tier NULLS FIRST,
      deleted_at NULLS FIRST) AS n
  FROM feed),
trimmed AS (
  SELECT customer_id, updated_at, n, is_deleted, signup_date, credit_limit,
    nullif(regexp_replace(COLUMNS('_code|_name|company|city|country|phone|email|website|segment|tier'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '')
  FROM tidy),
cleaned AS (
  SELECT customer_id, updated_at, n, customer_code, first_name, last_name, company, city, country, phone_1, phone_2,
    lower(email) AS email, website, signup_date, upper(segment) AS segment, credit_limit, upper(loyalty_tier) AS loyalty_tier, is_deleted
  FROM trimmed),
packed AS (
  SELECT *, to_json({a: customer_code, b: first_name, c: last_name, d: company, e: city, f: country, g: phone_1, h: phone_2, i: email,
    j: website, k: signup_date, l: segment, m: credit_limit, n: loyalty_tier, o: is_deleted})::VARCHAR AS state FROM cleaned),
changed AS (
  SELECT * FROM packed QUALIFY lag(state) OVER (PARTITION BY customer_id ORDER BY n) IS DISTINCT FROM state),
bounded AS (
  SELECT *, row_number() OVER w AS version_no, lead(updated_at) OVER w AS following FROM changed WINDOW w AS (PARTITION BY customer_id ORDER BY n))
SELECT customer_id, version_no, customer_code, first_name, last_name, company, city, country, phone_1, phone_2, email, website,
  signup_date, segment, credit_limit, loyalty_tier, is_deleted, updated_at AS __effective_from_date,
  CASE WHEN following IS NULL THEN TIMESTAMP '9999-12-01' ELSE greatest(following - INTERVAL 1 MINUTE, updated_at) END AS __effective_to_date,
  CASE WHEN following IS NULL THEN 1 ELSE 0 END AS __is_active
FROM bounded
"""

# Compares every instant at which a customer's totals could change with every state of the contracts they held.
CUSTOMER_VALUE_HISTORY_SQL = """
WITH contract_states AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY branch_code, contract_no ORDER BY updated_at) AS until FROM (
    SELECT * FROM contract_feed WHERE branch_code IS NOT NULL AND contract_no IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY branch_code, contract_no, updated_at ORDER BY __data_loaded_at DESC NULLS LAST,
      customer_id DESC NULLS LAST, product_code DESC NULLS LAST, plan_name DESC NULLS LAST, monthly_fee DESC NULLS LAST,
      currency DESC NULLS LAST, status DESC NULLS LAST, __is_deleted DESC NULLS LAST, __deleted_at DESC NULLS LAST) = 1)),
held AS (
  SELECT customer_id, nullif(upper(trim(currency)), '') AS currency, coalesce(monthly_fee, 0) AS fee, updated_at AS since,
    coalesce(until, TIMESTAMP '9999-12-01') AS until
  FROM contract_states WHERE customer_id IS NOT NULL AND lower(trim(status)) = 'active' AND __is_deleted IS DISTINCT FROM 1),
segments AS (
  SELECT customer_id, updated_at, nullif(upper(trim(segment)), '') AS segment FROM customer_feed
  WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY __data_loaded_at DESC NULLS LAST,
    customer_code DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, company DESC NULLS LAST, city DESC NULLS LAST,
    country DESC NULLS LAST, phone_1 DESC NULLS LAST, phone_2 DESC NULLS LAST, email DESC NULLS LAST, website DESC NULLS LAST,
    signup_date DESC NULLS LAST, segment DESC NULLS LAST) = 1),
instants AS (
  SELECT customer_id, currency, since AS t FROM held UNION SELECT customer_id, currency, until FROM held
  UNION SELECT h.customer_id, h.currency, s.updated_at FROM held h JOIN segments s USING (customer_id)),
totals AS (
  SELECT i.customer_id, i.currency, i.t, count(h.since) AS contracts, coalesce(sum(h.fee), 0) AS fees
  FROM instants i LEFT JOIN held h ON h.customer_id = i.customer_id AND h.currency IS NOT DISTINCT FROM i.currency AND h.since <= i.t AND i.t < h.until
  GROUP BY ALL),
named AS (
  SELECT t.*, s.segment FROM totals t ASOF LEFT JOIN segments s ON t.customer_id = s.customer_id AND t.t >= s.updated_at),
marked AS (
  SELECT *, row(contracts, fees, coalesce(segment, ''))::VARCHAR AS state FROM named),
changed AS (
  SELECT * FROM marked QUALIFY lag(state) OVER (PARTITION BY customer_id, currency ORDER BY t) IS DISTINCT FROM state),
periods AS (
  SELECT *, lead(t) OVER (PARTITION BY customer_id, currency ORDER BY t) AS following FROM changed)
SELECT customer_id, currency, segment, contracts, fees::DECIMAL(20, 2) AS monthly_fees, t AS valid_from,
  coalesce(following, TIMESTAMP '9999-12-01') AS valid_to
FROM periods WHERE contracts > 0
"""
