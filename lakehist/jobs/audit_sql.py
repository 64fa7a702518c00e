"""Reference SQL (DuckDB dialect) stating what the audit jobs return, written with plain subqueries."""

from __future__ import annotations

from lakehist.jobs.reference_sql import CONTRACT_COLS, CUSTOMER_VALUES, FEED_COLS, _desc, _list

_COMPARED = [*CUSTOMER_VALUES, "updated_at"]

HISTORY_SOURCE_RECONCILIATION_SQL = f"""
WITH m AS (SELECT max(__data_loaded_at) AS m FROM customer_history),
src AS (SELECT * FROM customer_feed, m WHERE __data_loaded_at <= m AND updated_at IS NOT NULL AND customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, __data_loaded_at DESC, {_desc(FEED_COLS)}) = 1),
opened AS (SELECT * FROM customer_history WHERE __is_active = 1 AND customer_id IS NOT NULL),
ids AS (SELECT customer_id FROM src UNION SELECT customer_id FROM opened),
found AS (SELECT i.customer_id, (SELECT count(*) FROM opened o WHERE o.customer_id = i.customer_id) AS open_rows,
        s.customer_id IS NOT NULL AS known, coalesce(s.deleted_at <= s.m, false) AS deleted,
        EXISTS (SELECT 1 FROM opened o WHERE o.customer_id = i.customer_id
                AND ({" OR ".join(f"o.{c} IS DISTINCT FROM s.{c}" for c in _COMPARED)})) AS other
        FROM ids i LEFT JOIN src s ON s.customer_id = i.customer_id)
SELECT customer_id, CASE WHEN NOT known THEN 'unknown' WHEN deleted THEN 'not_closed' WHEN open_rows = 0 THEN 'missing' ELSE 'differs' END AS finding, open_rows
FROM found WHERE CASE WHEN NOT known OR deleted THEN open_rows > 0 ELSE open_rows = 0 OR other END"""

HISTORY_TIME_TRAVEL_SQL = """
WITH seen AS (SELECT f.* FROM history_files f WHERE snapshot_id IN
              (SELECT snapshot_id FROM history_snapshots WHERE committed_at <= TIMESTAMP '2024-04-15 12:00:00'))
SELECT * EXCLUDE (file_id) FROM history_file_rows WHERE file_id IN (SELECT file_id FROM seen WHERE action = 'add')
AND file_id NOT IN (SELECT file_id FROM seen WHERE action = 'remove' AND file_id IS NOT NULL)"""

SNAPSHOT_RETENTION_SQL = """
WITH s AS (SELECT *, row_number() OVER (ORDER BY committed_at, snapshot_id) AS n FROM
           (SELECT DISTINCT snapshot_id, committed_at FROM history_snapshots WHERE committed_at IS NOT NULL)),
log AS (SELECT DISTINCT file_id, action, n FROM history_files JOIN s USING (snapshot_id)),
sizes AS (SELECT file_id, max(byte_size) AS size FROM history_files WHERE action = 'add' GROUP BY file_id),
held AS (SELECT s.n, z.file_id, z.size FROM s, sizes z
         WHERE EXISTS (SELECT 1 FROM log l WHERE l.file_id = z.file_id AND l.action = 'add' AND l.n <= s.n)
         AND NOT EXISTS (SELECT 1 FROM log l WHERE l.file_id = z.file_id AND l.action = 'remove' AND l.n <= s.n))
SELECT snapshot_id, committed_at, count(h.file_id) AS n_files, coalesce(sum(h.size), 0) AS total_bytes,
       coalesce(sum(h.size) FILTER (NOT EXISTS (SELECT 1 FROM held k WHERE k.file_id = h.file_id AND k.n > h.n)), 0) AS freed_bytes
FROM s LEFT JOIN held h ON h.n = s.n WHERE s.n <= (SELECT max(n) FROM s) - 10 GROUP BY ALL"""

LOAD_DURATION_REPORT_SQL = """
WITH t AS (SELECT *, date_diff('microsecond', started_at, ended_at) / 1e6 AS d FROM load_timings)
SELECT sink_schema, sink_table, count(*) AS runs, count(*) FILTER (ended_at IS NULL) AS unfinished, sum(d) AS total_seconds,
       avg(d) AS mean_seconds, quantile_disc(d, 0.95) AS p95_seconds, max(d) AS max_seconds FROM t GROUP BY ALL"""


def _rejects(table: str, keys: list[str]) -> str:
    no_key = " OR ".join(f"a.{k} IS NULL" for k in keys)
    same = " AND ".join(f"b.{k} = a.{k}" for k in keys)
    return f"""SELECT '{table}' AS source_table, __data_loaded_at, reason, count(*) AS n_rows FROM (
        SELECT __data_loaded_at, CASE WHEN {no_key} THEN 'null_key' WHEN updated_at IS NULL THEN 'null_change_time'
        WHEN EXISTS (SELECT 1 FROM {table} b WHERE {same} AND b.__data_loaded_at < a.__data_loaded_at AND b.updated_at > a.updated_at)
        THEN 'late' END AS reason FROM {table} a) WHERE reason IS NOT NULL GROUP BY ALL"""


MERGE_REJECTS_BY_REASON_SQL = f"{_rejects('customer_feed', ['customer_id'])} UNION ALL {_rejects('contract_feed', ['branch_code', 'contract_no'])}"


def _state(table: str, keys: list[str], columns: list[str]) -> str:
    return f"""(SELECT t, {_list(columns)} FROM {table}, ends WHERE updated_at < t AND {" AND ".join(f"{k} IS NOT NULL" for k in keys)}
        QUALIFY row_number() OVER (PARTITION BY t, {_list(keys)} ORDER BY updated_at DESC, __data_loaded_at DESC, {_desc(columns)}) = 1)"""


MONTHLY_CONTRACT_REVENUE_SQL = f"""
WITH ends AS (SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH)) AS t)
SELECT strftime(c.t - INTERVAL 1 DAY, '%Y-%m') AS month, nullif(upper(trim(o.segment)), '') AS segment, nullif(upper(trim(c.currency)), '') AS currency,
       count(*) AS contracts, count(DISTINCT c.customer_id) AS customers, sum(coalesce(monthly_fee, 0)) AS monthly_revenue
FROM {_state("contract_feed", ["branch_code", "contract_no"], CONTRACT_COLS)} c
LEFT JOIN {_state("customer_feed", ["customer_id"], FEED_COLS)} o ON o.t = c.t AND o.customer_id = c.customer_id
WHERE lower(trim(c.status)) = 'active' AND c.__is_deleted IS DISTINCT FROM 1 GROUP BY ALL"""
