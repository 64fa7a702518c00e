"""Reference SQL (DuckDB dialect) stating what the jobs compute, over tables registered
as views under their own names.  Tests compare each job with its statement here.

The statements are written independently of the Spark code, mostly as plain
windows, correlated subqueries and self-joins that are easy to check by eye.
"""

from __future__ import annotations

NOW = "TIMESTAMP '2024-07-01 00:00:00'"
OPEN = "TIMESTAMP '9999-12-01 00:00:00'"
FLOOR = "TIMESTAMP '1900-01-01 00:00:00'"

CUSTOMER_VALUES = ["customer_code", "first_name", "last_name", "company", "city", "country", "phone_1", "phone_2",
                   "email", "website", "signup_date", "segment", "credit_limit"]
FEED_COLS = ["customer_id", *CUSTOMER_VALUES, "loyalty_tier", "updated_at", "deleted_at", "__data_loaded_at",
             "__source_name", "__entity_name"]
HIST_COLS = [c for c in FEED_COLS if c != "loyalty_tier"] + ["__effective_from_date", "__effective_to_date",
                                                             "__is_active"]
TRACKED = ["customer_id", *CUSTOMER_VALUES, "loyalty_tier", "updated_at"]
HIST_TRACKED = [c for c in TRACKED if c != "loyalty_tier"]
CONTRACT_COLS = ["branch_code", "contract_no", "customer_id", "product_code", "plan_name", "monthly_fee", "currency",
                 "status", "signed_at", "updated_at", "__is_deleted", "__deleted_at", "__data_loaded_at",
                 "__source_name", "__entity_name"]
CONTRACT_SELECTED = ["branch_code", "contract_no", "customer_id", "product_code", "plan_name", "monthly_fee",
                     "currency", "status", "updated_at", "__data_loaded_at", "__source_name", "__entity_name"]
VALIDITY = ["__effective_from_date", "__effective_to_date", "__is_active"]


def _list(cols, prefix=""):
    return ", ".join(f"{prefix}{c}" for c in cols)


def _differs(cols, a, b):
    return "(" + " OR ".join(f"{a}.{c} IS DISTINCT FROM {b}.{c}" for c in cols) + ")"


def _desc(cols):
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def _asc(cols):
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


BATCH = ("(SELECT * FROM customer_feed WHERE __data_loaded_at > (SELECT max(__data_loaded_at) FROM customer_history)"
         " OR (SELECT max(__data_loaded_at) FROM customer_history) IS NULL)")
DELETE_MARK = (f"(SELECT coalesce(max(deleted_at) FILTER (WHERE deleted_at <= {NOW}), {FLOOR}) "
               "FROM customer_history)")

# ---------------------------------------------------------------- scans and marks

TABLE_SCAN_SQL = "SELECT customer_id, email, updated_at FROM customer_feed"
INCREMENTAL_SCAN_SQL = f"SELECT * FROM {BATCH} b"
TOMBSTONE_SCAN_SQL = f"SELECT * FROM customer_feed WHERE deleted_at > {DELETE_MARK} AND deleted_at <= {NOW}"
LOAD_WATERMARK_SQL = "SELECT max(__data_loaded_at) AS mark FROM customer_history"
DELETE_WATERMARK_SQL = f"SELECT {DELETE_MARK} AS mark"
TABLE_WRITE_SQL = "SELECT * FROM customer_feed UNION ALL SELECT * FROM customer_feed"
SCHEMA_MERGE_WRITE_SQL = (
    "SELECT *, CAST(NULL AS VARCHAR) AS loyalty_tier FROM customer_history UNION ALL "
    f"SELECT {_list([c for c in FEED_COLS if c != 'loyalty_tier'])}, CAST(NULL AS TIMESTAMP), CAST(NULL AS TIMESTAMP), "
    "CAST(NULL AS INTEGER), loyalty_tier FROM customer_feed WHERE __data_loaded_at >= TIMESTAMP '2024-04-01'")
LEGACY_CALENDAR_WRITE_SQL = ("SELECT DISTINCT customer_id, strftime(signup_date, '%Y-%m-%d') AS signup_date "
                             "FROM customer_feed WHERE customer_id IS NOT NULL AND signup_date < DATE '1582-10-15'")
OPEN_VERSION_SQL = (f"SELECT *, updated_at AS __effective_from_date, {OPEN} AS __effective_to_date, "
                    "1 AS __is_active FROM customer_feed")
VALIDITY_BOUNDS_SQL = ("SELECT customer_id, updated_at, updated_at AS start_same, updated_at + INTERVAL 1 SECOND "
                       "AS start_late, updated_at - INTERVAL 1 MINUTE AS close_before, "
                       f"{OPEN} AS open_end FROM customer_feed")
ROW_CHECKSUM_SQL = ("SELECT customer_id, updated_at, __data_loaded_at, md5(concat_ws('|', "
                    + ", ".join(f"CAST({c} AS VARCHAR)" for c in TRACKED) + ")) AS row_checksum FROM customer_feed")
COMPOSITE_KEY_SQL = ("SELECT DISTINCT branch_code, contract_no, "
                     "md5(CAST(branch_code AS VARCHAR) || CAST(contract_no AS VARCHAR)) AS key_hash FROM contract_feed")

# ---------------------------------------------------------------- splits, joins and picks

SPLIT_ACTIVE_SQL = ("SELECT *, CASE WHEN __is_active = 1 THEN 'current' ELSE 'closed' END AS part "
                    "FROM customer_history")
SPLIT_DUE_DELETES_SQL = (f"SELECT *, coalesce(deleted_at <= {NOW}, false) AS due FROM customer_history "
                         "WHERE __is_active = 1")
HISTORY_LAYOUT_SQL = ("SELECT " + _list(["customer_id", *CUSTOMER_VALUES, "updated_at", "deleted_at", "__source_name",
                                         "__entity_name", "__data_loaded_at", *VALIDITY]) + " FROM customer_history")
DETECT_NEW_SQL = (f"SELECT * FROM {BATCH} b WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM "
                  "customer_history h WHERE h.__is_active = 1 AND h.customer_id = b.customer_id)")
DETECT_CHANGED_SQL = (f"SELECT * FROM {BATCH} b WHERE EXISTS (SELECT 1 FROM customer_history h WHERE "
                      f"h.__is_active = 1 AND h.customer_id = b.customer_id AND {_differs(HIST_TRACKED, 'h', 'b')})")
EXPIRE_SUPERSEDED_SQL = f"""
WITH b AS (SELECT * FROM {BATCH} x WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL),
h AS (SELECT *, row_number() OVER () AS rid FROM customer_history WHERE __is_active = 1),
t AS (SELECT h.rid, min(b.updated_at) AS t FROM h JOIN b ON b.customer_id = h.customer_id
      AND b.updated_at >= h.__effective_from_date AND {_differs(HIST_TRACKED, 'h', 'b')} GROUP BY h.rid)
SELECT {_list([c for c in HIST_COLS if c not in VALIDITY], 'h.')}, h.__effective_from_date,
  CASE WHEN t.t IS NULL THEN h.__effective_to_date
       ELSE greatest(t.t - INTERVAL 1 MINUTE, h.__effective_from_date) END AS __effective_to_date,
  CASE WHEN t.t IS NULL THEN h.__is_active ELSE 0 END AS __is_active
FROM h LEFT JOIN t ON h.rid = t.rid"""
APPLY_HARD_DELETES_SQL = f"""
WITH d AS (SELECT customer_id, deleted_at FROM customer_feed WHERE customer_id IS NOT NULL
           AND deleted_at > {DELETE_MARK} AND deleted_at <= {NOW}),
h AS (SELECT *, row_number() OVER () AS rid FROM customer_history WHERE __is_active = 1),
t AS (SELECT h.rid, min(d.deleted_at) AS t FROM h JOIN d ON d.customer_id = h.customer_id
      AND d.deleted_at >= h.__effective_from_date GROUP BY h.rid)
SELECT {_list([c for c in HIST_COLS if c not in VALIDITY and c != 'deleted_at'], 'h.')},
  coalesce(t.t, h.deleted_at) AS deleted_at, h.__effective_from_date,
  coalesce(t.t, h.__effective_to_date) AS __effective_to_date,
  CASE WHEN t.t IS NULL THEN h.__is_active ELSE 0 END AS __is_active
FROM h LEFT JOIN t ON h.rid = t.rid"""

_DEDUP_GROUP = [c for c in FEED_COLS if c not in ("deleted_at", "__data_loaded_at", "__source_name", "__entity_name")]
DEDUP_BATCH_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY {_list(_DEDUP_GROUP)} ORDER BY __data_loaded_at DESC,
  __source_name, __entity_name) AS rn, max(deleted_at) OVER (PARTITION BY {_list(_DEDUP_GROUP)}) AS md,
  max(__data_loaded_at) OVER (PARTITION BY {_list(_DEDUP_GROUP)}) AS ml FROM {BATCH} b)
SELECT {_list(_DEDUP_GROUP)}, md AS deleted_at, ml AS __data_loaded_at, __source_name, __entity_name FROM r
WHERE rn = 1"""
_SOFT_GROUP = [c for c in CONTRACT_COLS if c not in ("__is_deleted", "__deleted_at", "__data_loaded_at",
                                                     "__source_name", "__entity_name")]
DEDUP_SOFT_DELETES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY {_list(_SOFT_GROUP)} ORDER BY __data_loaded_at DESC,
  __source_name, __entity_name) AS rn,
  max(__is_deleted) OVER g AS mi, max(__deleted_at) OVER g AS md, max(__data_loaded_at) OVER g AS ml
  FROM contract_feed WINDOW g AS (PARTITION BY {_list(_SOFT_GROUP)}))
SELECT {_list(_SOFT_GROUP)}, mi AS __is_deleted, md AS __deleted_at, ml AS __data_loaded_at, __source_name,
  __entity_name FROM r WHERE rn = 1"""

_LATEST_ORDER = f"updated_at DESC NULLS LAST, __data_loaded_at DESC, {_desc(FEED_COLS)}"
LATEST_PER_KEY_SQL = f"""
SELECT {_list(FEED_COLS)} FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_LATEST_ORDER}) AS rn
FROM customer_feed WHERE customer_id IS NOT NULL) WHERE rn = 1"""
CURRENT_CUSTOMERS_SQL = f"SELECT * FROM ({LATEST_PER_KEY_SQL}) WHERE NOT coalesce(deleted_at <= {NOW}, false)"
REJECT_QUARANTINE_SQL = ("SELECT *, CASE WHEN customer_id IS NULL THEN 'null_key' ELSE 'null_change_time' END "
                         "AS reason FROM customer_feed WHERE customer_id IS NULL OR updated_at IS NULL")

_DUE = f"coalesce(deleted_at <= {NOW}, false)"


def initial_load_sql(source: str, now: str = NOW) -> str:
    """First load of the customer feed rows in ``source`` with the given now."""
    due = f"coalesce(deleted_at <= {now}, false)"
    return f"""
SELECT {_list(FEED_COLS)}, updated_at AS __effective_from_date,
  CASE WHEN {due} THEN deleted_at ELSE {OPEN} END AS __effective_to_date,
  CASE WHEN {due} THEN 0 ELSE 1 END AS __is_active
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, __data_loaded_at DESC,
  {due} DESC, {_desc(TRACKED)}, {_desc(FEED_COLS)}) AS rn
  FROM {source} WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1"""


HISTORY_INITIAL_LOAD_SQL = f"""
SELECT {_list(FEED_COLS)}, updated_at AS __effective_from_date,
  CASE WHEN {_DUE} THEN deleted_at ELSE {OPEN} END AS __effective_to_date,
  CASE WHEN {_DUE} THEN 0 ELSE 1 END AS __is_active
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, __data_loaded_at DESC,
  {_DUE} DESC, {_desc(TRACKED)}, {_desc(FEED_COLS)}) AS rn
  FROM customer_feed WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1"""
DRIFT_REBUILD_SQL = HISTORY_INITIAL_LOAD_SQL
KEYLESS_SNAPSHOT_LOAD_SQL = (f"SELECT *, updated_at AS __effective_from_date, {OPEN} AS __effective_to_date, "
                             "1 AS __is_active FROM contract_feed")


def _chain_sql(source: str, cols: list[str], tracked: list[str]) -> str:
    group = [c for c in cols if c not in ("__data_loaded_at", "__source_name", "__entity_name")]
    lags = " OR ".join(f"lag({c}) OVER w IS DISTINCT FROM {c}" for c in tracked)
    return f"""
WITH r AS (SELECT * FROM {source} WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL),
d AS (SELECT {_list(cols)} FROM (SELECT *, row_number() OVER (PARTITION BY {_list(group)}
      ORDER BY __data_loaded_at DESC, __source_name DESC, __entity_name DESC) AS rn FROM r) WHERE rn = 1),
o AS (SELECT *, (row_number() OVER w = 1) OR {lags} AS keep FROM d
      WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at, __data_loaded_at, {_asc(group)})),
k AS (SELECT * FROM o WHERE keep)
SELECT {_list(cols)}, updated_at AS __effective_from_date,
  CASE WHEN lead(updated_at) OVER w IS NULL THEN {OPEN}
       ELSE greatest(lead(updated_at) OVER w - INTERVAL 1 MINUTE, updated_at) END AS __effective_to_date,
  CASE WHEN lead(updated_at) OVER w IS NULL THEN 1 ELSE 0 END AS __is_active
FROM k WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at, __data_loaded_at, {_asc(group)})"""


FEED_VERSION_CHAIN_SQL = _chain_sql("customer_feed", FEED_COLS, TRACKED)

# ---------------------------------------------------------------- the merge


def _nulls(cols: list[str]) -> str:
    return ", ".join(f"NULL AS {c}" for c in cols)


def merge_sql(hist: str, feed: str, cols: list[str], keys: list[str], tracked: list[str], delete_col: str | None,
              offset_s: int = 0, soft: bool = False, now: str = NOW, upto: str | None = None) -> str:
    """Reference merge: events, seeds, skip rules and version ends as plain windows.

    hist and feed are relations; cols are the history's data columns in order
    (validity columns follow).
    """
    k = _list(keys)
    keq = " AND ".join(f"s.{c} = e.{c}" for c in keys)
    order = f"t, kind, __data_loaded_at, {_asc(tracked)}"
    lineage = ["__source_name", "__entity_name"]
    maxed = ["__data_loaded_at"] + ([delete_col] if delete_col else []) + (
        ["__is_deleted", "__deleted_at"] if soft else [])
    others = [c for c in cols if c not in tracked and c not in maxed and c not in lineage]
    group = [*tracked, *others]
    due = f"coalesce({delete_col} <= {now}, false)" if delete_col else "false"
    batch_cond = "(m.m IS NULL OR f.__data_loaded_at > m.m)"
    if delete_col:
        batch_cond += (f" OR (f.{delete_col} > (SELECT coalesce(max({delete_col}) FILTER (WHERE {delete_col} <= {now}),"
                       f" {FLOOR}) FROM hist) AND f.{delete_col} <= {now})")
    if upto:
        batch_cond = f"({batch_cond}) AND f.__data_loaded_at <= {upto}"
    non_key = [c for c in cols if c not in keys and c != "__data_loaded_at"]
    maxes = ", ".join(f"max({c}) OVER g AS {c}" for c in maxed)
    tomb_cte = ""
    tomb_union = ""
    if delete_col:
        tomb_cte = f""",
tb AS (SELECT {k}, greatest({delete_col}, updated_at) AS t, max(__data_loaded_at) AS __data_loaded_at FROM acc
       WHERE {due} GROUP BY {k}, greatest({delete_col}, updated_at))"""
        tomb_union = f"UNION ALL SELECT {k}, {_nulls(non_key)}, __data_loaded_at, 2 AS kind, t FROM tb"
    skip_state = " AND ".join(f"NOT (lag({c}) OVER w IS DISTINCT FROM {c})" for c in tracked)
    close_del = (f"CASE WHEN nk = 2 THEN nt ELSE {delete_col} END AS {delete_col}" if delete_col else None)
    out_cols = []
    for c in cols:
        out_cols.append(close_del if c == delete_col else c)
    return f"""
WITH hist AS (SELECT *, row_number() OVER () AS _rid FROM {hist}),
m AS (SELECT max(__data_loaded_at) AS m FROM hist),
batch AS (SELECT f.* FROM {feed} f, m WHERE {batch_cond}),
acc AS (SELECT * FROM batch WHERE {" AND ".join(f"{c} IS NOT NULL" for c in keys)} AND updated_at IS NOT NULL),
st AS (SELECT {_list(cols)}, 1 AS kind, updated_at AS t FROM (
       SELECT {_list(group)}, {maxes}, __source_name, __entity_name,
         row_number() OVER (PARTITION BY {_list(group)} ORDER BY __data_loaded_at DESC, __source_name,
         __entity_name) AS rn
       FROM acc WHERE NOT {due} WINDOW g AS (PARTITION BY {_list(group)})) WHERE rn = 1){tomb_cte},
ev AS (SELECT {_list(cols)}, kind, t FROM st {tomb_union}),
seed AS (SELECT * FROM (SELECT h.*, row_number() OVER (PARTITION BY {k} ORDER BY __effective_from_date DESC,
           __is_active DESC, __data_loaded_at DESC, {_desc(cols)}, _rid DESC) AS rn,
           max(__is_active) OVER (PARTITION BY {k}) AS had
         FROM hist h WHERE ({k}) IN (SELECT DISTINCT {k} FROM ev)) WHERE rn = 1),
sx AS (SELECT *, coalesce(updated_at, __effective_from_date - INTERVAL {offset_s} SECOND) AS st_t,
         CASE WHEN __is_active = 1 THEN coalesce(updated_at, __effective_from_date - INTERVAL {offset_s} SECOND)
              ELSE greatest(__effective_to_date, coalesce(updated_at, __effective_from_date
                            - INTERVAL {offset_s} SECOND)) END AS sl FROM seed),
evl AS (SELECT e.*, s.sl, s.had FROM ev e LEFT JOIN sx s ON {keq}),
items AS (
  SELECT {_list(cols)}, kind, t, CAST(NULL AS TIMESTAMP) AS f0, coalesce(had, 0) AS had FROM evl
    WHERE sl IS NULL OR t >= sl
  UNION ALL SELECT {_list(cols)}, 0, st_t, __effective_from_date, had FROM sx WHERE __is_active = 1
  UNION ALL SELECT {k}, {_nulls(non_key)}, __data_loaded_at, 2, sl, NULL, had FROM sx WHERE __is_active <> 1),
o1 AS (SELECT *, CASE WHEN kind = 1 AND lag(kind) OVER w IN (0, 1) AND {skip_state} THEN true
                      WHEN kind = 2 AND coalesce(lag(kind) OVER w = 2, true) THEN true ELSE false END AS skip
       FROM items WINDOW w AS (PARTITION BY {k} ORDER BY {order})),
o2 AS (SELECT *, lead(kind) OVER w AS nk, lead(t) OVER w AS nt FROM (SELECT * FROM o1 WHERE NOT skip)
       WINDOW w AS (PARTITION BY {k} ORDER BY {order})),
v AS (SELECT *, CASE WHEN kind = 0 THEN f0 ELSE t + INTERVAL {offset_s} SECOND END AS start FROM o2
      WHERE kind IN (0, 1))
SELECT {_list([c for c in cols])}, __effective_from_date, __effective_to_date, __is_active
FROM hist h WHERE NOT EXISTS (SELECT 1 FROM sx WHERE sx.__is_active = 1 AND sx._rid = h._rid)
UNION ALL
SELECT {", ".join(out_cols)}, start AS __effective_from_date,
  CASE WHEN nk IS NULL THEN {OPEN} WHEN nk = 2 THEN greatest(nt, start)
       ELSE greatest(nt - INTERVAL 1 MINUTE, start) END AS __effective_to_date,
  CASE WHEN nk IS NULL THEN 1 ELSE 0 END AS __is_active
FROM v"""


_HIST_DATA = [c for c in HIST_COLS if c not in VALIDITY]
HISTORY_MERGE_HARD_DELETE_SQL = merge_sql(
    "customer_history", f"(SELECT {_list(_HIST_DATA)} FROM customer_feed)", _HIST_DATA, ["customer_id"],
    HIST_TRACKED, "deleted_at")
RERUN_IDEMPOTENT_LOAD_SQL = HISTORY_MERGE_HARD_DELETE_SQL
_NODEL = [c for c in _HIST_DATA if c != "deleted_at"]
HISTORY_MERGE_SQL = merge_sql(
    f"(SELECT {_list(_NODEL + VALIDITY)} FROM customer_history)", f"(SELECT {_list(_NODEL)} FROM customer_feed)",
    _NODEL, ["customer_id"], HIST_TRACKED, None)
_EVOLVED = [c for c in FEED_COLS]
DRIFT_EVOLVE_SQL = merge_sql(
    f"(SELECT {_list(['customer_id', *CUSTOMER_VALUES])}, CAST(NULL AS VARCHAR) AS loyalty_tier, "
    f"{_list(['updated_at', 'deleted_at', '__data_loaded_at', '__source_name', '__entity_name', *VALIDITY])} "
    "FROM customer_history)", "customer_feed", _EVOLVED, ["customer_id"], TRACKED, "deleted_at")


def _contract_initial(cols: list[str], tracked: list[str], offset_s: int) -> str:
    return f"""(SELECT {_list(cols)}, updated_at + INTERVAL {offset_s} SECOND AS __effective_from_date,
  {OPEN} AS __effective_to_date, 1 AS __is_active
FROM (SELECT *, row_number() OVER (PARTITION BY branch_code, contract_no ORDER BY updated_at DESC,
  __data_loaded_at DESC, {_desc(tracked)}, {_desc(cols)}) AS rn
  FROM contract_feed WHERE branch_code IS NOT NULL AND contract_no IS NOT NULL AND updated_at IS NOT NULL
  AND __data_loaded_at < TIMESTAMP '2024-04-01') WHERE rn = 1)"""


_CONTRACT_TRACKED = [c for c in CONTRACT_SELECTED if c not in ("__data_loaded_at", "__source_name", "__entity_name")]
HISTORY_MERGE_COMPOSITE_KEY_SQL = merge_sql(
    _contract_initial(CONTRACT_SELECTED, _CONTRACT_TRACKED, 0), f"(SELECT {_list(CONTRACT_SELECTED)} FROM contract_feed)",
    CONTRACT_SELECTED, ["branch_code", "contract_no"], _CONTRACT_TRACKED, None)
SINGLE_TABLE_INCREMENTAL_LOAD_SQL = HISTORY_MERGE_COMPOSITE_KEY_SQL
_SOFT_TRACKED = [c for c in CONTRACT_COLS if c not in ("__is_deleted", "__deleted_at", "__data_loaded_at",
                                                       "__source_name", "__entity_name")]
HISTORY_MERGE_SOFT_DELETE_SQL = merge_sql(
    _contract_initial(CONTRACT_COLS, _SOFT_TRACKED, 1), "contract_feed", CONTRACT_COLS,
    ["branch_code", "contract_no"], _SOFT_TRACKED, None, offset_s=1, soft=True)

# ---------------------------------------------------------------- reports

POINT_IN_TIME_SNAPSHOT_SQL = ("SELECT * FROM customer_history WHERE __effective_from_date <= TIMESTAMP "
                              "'2024-02-15 12:00:00' AND TIMESTAMP '2024-02-15 12:00:00' <= __effective_to_date")


def _state(t: str) -> str:
    return f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY __effective_from_date
DESC, __is_active DESC, {_desc(HIST_COLS)}) AS rn FROM customer_history WHERE __effective_from_date <= {t}
AND {t} <= __effective_to_date) WHERE rn = 1)"""


CHANGES_BETWEEN_SQL = f"""
SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
  CASE WHEN a.customer_id IS NULL THEN 'added' WHEN b.customer_id IS NULL THEN 'removed' ELSE 'changed' END
  AS change_kind
FROM {_state("TIMESTAMP '2024-02-01'")} a FULL OUTER JOIN {_state("TIMESTAMP '2024-03-01'")} b
  ON a.customer_id = b.customer_id
WHERE a.customer_id IS NULL OR b.customer_id IS NULL OR {_differs(CUSTOMER_VALUES, 'a', 'b')}"""
CONTRACT_CUSTOMER_AS_OF_SQL = """
WITH c AS (SELECT *, row_number() OVER () AS cid FROM contract_feed),
m AS (SELECT * FROM (SELECT c.cid, h.company, h.country, h.segment, h.__effective_from_date AS version_from,
        row_number() OVER (PARTITION BY c.cid ORDER BY h.__effective_from_date DESC, h.__is_active DESC,
        h.__data_loaded_at DESC) AS rn
      FROM c JOIN customer_history h ON h.customer_id = c.customer_id
        AND h.__effective_from_date <= c.signed_at AND c.signed_at <= h.__effective_to_date) WHERE rn = 1)
SELECT c.branch_code, c.contract_no, c.customer_id, c.signed_at, c.updated_at, c.__data_loaded_at,
  m.company, m.country, m.segment, m.version_from
FROM c LEFT JOIN m ON c.cid = m.cid"""
HISTORY_INTEGRITY_AUDIT_SQL = f"""
WITH h AS (SELECT *, row_number() OVER () AS rid FROM customer_history),
ov AS (SELECT DISTINCT a.rid, a.customer_id FROM h a JOIN h b ON a.customer_id = b.customer_id AND a.rid <> b.rid
  AND a.__effective_from_date <= a.__effective_to_date AND b.__effective_from_date <= b.__effective_to_date
  AND greatest(a.__effective_from_date, b.__effective_from_date)
      < least(a.__effective_to_date, b.__effective_to_date))
SELECT customer_id, 'several_open' AS problem, count(*) AS n_rows FROM h WHERE __is_active = 1
  GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT customer_id, 'inverted', count(*) FROM h WHERE __effective_to_date < __effective_from_date
  GROUP BY customer_id
UNION ALL SELECT customer_id, 'overlap', count(*) FROM ov GROUP BY customer_id
UNION ALL SELECT customer_id, 'flag_mismatch', count(*) FROM h WHERE (__is_active = 1 AND __effective_to_date <> {OPEN})
  OR (__is_active = 0 AND __effective_to_date = {OPEN}) GROUP BY customer_id"""
_COLLAPSE_CMP = [*CUSTOMER_VALUES, "deleted_at"]
_COLLAPSE_ORDER = f"__effective_from_date, __effective_to_date, __data_loaded_at, {_asc(HIST_COLS)}"
COLLAPSE_REDUNDANT_VERSIONS_SQL = f"""
WITH o AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR """ + " OR ".join(
    f"lag({c}) OVER w IS DISTINCT FROM {c}" for c in _COLLAPSE_CMP) + f""" THEN 1 ELSE 0 END AS brk
  FROM customer_history WINDOW w AS (PARTITION BY customer_id ORDER BY {_COLLAPSE_ORDER})),
r AS (SELECT *, sum(brk) OVER (PARTITION BY customer_id ORDER BY {_COLLAPSE_ORDER}
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM o),
f AS (SELECT *, row_number() OVER (PARTITION BY customer_id, run ORDER BY {_COLLAPSE_ORDER}) AS a,
  last_value(__effective_to_date) OVER x AS lt, last_value(__is_active) OVER x AS la FROM r
  WINDOW x AS (PARTITION BY customer_id, run ORDER BY {_COLLAPSE_ORDER}
  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT {_list([c for c in HIST_COLS if c not in VALIDITY])}, __effective_from_date, lt AS __effective_to_date,
  la AS __is_active FROM f WHERE a = 1"""
LATE_ROW_REPORT_SQL = """
WITH r AS (SELECT customer_id, updated_at, __data_loaded_at FROM customer_feed
           WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL),
p AS (SELECT DISTINCT customer_id, __data_loaded_at FROM r),
s AS (SELECT p.customer_id, p.__data_loaded_at, (SELECT max(q.updated_at) FROM r q WHERE q.customer_id = p.customer_id
      AND q.__data_loaded_at < p.__data_loaded_at) AS newer_seen FROM p)
SELECT r.customer_id, r.updated_at, r.__data_loaded_at, s.newer_seen FROM r JOIN s
  ON r.customer_id = s.customer_id AND r.__data_loaded_at = s.__data_loaded_at WHERE r.updated_at < s.newer_seen"""
DUPLICATE_DELIVERY_REPORT_SQL = f"""
SELECT customer_id, updated_at, count(*) AS deliveries, count(DISTINCT __data_loaded_at) AS batches,
  min(__data_loaded_at) AS first_loaded_at, max(__data_loaded_at) AS last_loaded_at
FROM customer_feed GROUP BY {_list([c for c in FEED_COLS if c != '__data_loaded_at'])} HAVING count(*) > 1"""
VERSIONS_PER_KEY_SQL = """
SELECT customer_id, count(*) AS versions, count(*) FILTER (WHERE __is_active = 1) AS open_versions,
  min(__effective_from_date) AS first_from, max(__effective_from_date) AS last_from
FROM customer_history GROUP BY customer_id"""
DAILY_CHANGE_SUMMARY_SQL = """
WITH firsts AS (SELECT customer_id, min(__data_loaded_at) AS b FROM customer_feed WHERE customer_id IS NOT NULL
  GROUP BY customer_id)
SELECT f.__data_loaded_at AS batch, count(*) AS rows, count(DISTINCT f.customer_id) AS customers,
  (SELECT count(*) FROM firsts WHERE firsts.b = f.__data_loaded_at) AS new_customers,
  count(*) FILTER (WHERE f.deleted_at <= f.__data_loaded_at) AS tombstones,
  count(*) FILTER (WHERE f.customer_id IS NULL OR f.updated_at IS NULL) AS rejected
FROM customer_feed f GROUP BY f.__data_loaded_at"""
ATTRIBUTE_CHANGE_FREQUENCY_SQL = f"""
WITH v AS ({FEED_VERSION_CHAIN_SQL}),
d AS (SELECT """ + ", ".join(
    f"CASE WHEN lag(customer_id) OVER w IS NOT NULL AND lag({c}) OVER w IS DISTINCT FROM {c} THEN 1 ELSE 0 END AS {c}"
    for c in [*CUSTOMER_VALUES, "loyalty_tier"]) + f"""
  FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY __effective_from_date, __data_loaded_at,
  {_asc([c for c in FEED_COLS if c not in ('__data_loaded_at', '__source_name', '__entity_name')])}))
""" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST(sum({c}) AS BIGINT) AS changes FROM d"
                        for c in [*CUSTOMER_VALUES, "loyalty_tier"])
KEY_COLLISION_REPORT_SQL = """
WITH k AS (SELECT DISTINCT branch_code, contract_no, CAST(branch_code AS VARCHAR) || CAST(contract_no AS VARCHAR)
  AS key_text FROM contract_feed WHERE branch_code IS NOT NULL AND contract_no IS NOT NULL),
n AS (SELECT key_text, count(*) AS n_keys FROM k GROUP BY key_text HAVING count(*) > 1)
SELECT k.branch_code, k.contract_no, k.key_text, n.n_keys FROM k JOIN n USING (key_text)"""
CHECKSUM_COLLISION_REPORT_SQL = f"""
WITH c AS (SELECT DISTINCT {_list(TRACKED)} FROM customer_feed),
s AS (SELECT *, md5(concat_ws('|', """ + ", ".join(f"CAST({c} AS VARCHAR)" for c in TRACKED) + """)) AS row_checksum
  FROM c),
n AS (SELECT row_checksum, count(*) AS n_variants FROM s GROUP BY row_checksum HAVING count(*) > 1)
SELECT s.customer_id, s.updated_at, s.row_checksum, n.n_variants FROM s JOIN n USING (row_checksum)"""
LATEST_RUN_STATUS_SQL = """
SELECT sink_schema, sink_table, count(*) AS runs, count(*) FILTER (WHERE status = 'Fail') AS failures,
  arg_max(status, (log_date, CASE status WHEN 'Fail' THEN 3 WHEN 'Skipped' THEN 2 ELSE 1 END)) AS last_status,
  max(log_date) AS last_log_date, max(log_date) FILTER (WHERE status = 'Success') AS last_success_at
FROM load_runs GROUP BY sink_schema, sink_table"""

CHANGE_COUNTS_SQL = f"""
WITH after AS ({HISTORY_MERGE_HARD_DELETE_SQL}),
before AS (SELECT * FROM customer_history),
act AS (SELECT DISTINCT customer_id FROM before WHERE __is_active = 1),
added AS (SELECT a.* FROM after a WHERE NOT EXISTS (SELECT 1 FROM before b WHERE b.customer_id = a.customer_id
  AND b.__effective_from_date = a.__effective_from_date AND NOT {_differs(HIST_TRACKED, 'a', 'b')}))
SELECT (SELECT count(*) FROM after) AS row_count,
  (SELECT count(*) FROM added WHERE customer_id NOT IN (SELECT customer_id FROM act)) AS new,
  (SELECT count(*) FROM added WHERE customer_id IN (SELECT customer_id FROM act)) AS updated,
  (SELECT count(*) FROM after a WHERE a.__is_active = 0 AND a.deleted_at = a.__effective_to_date
     AND NOT EXISTS (SELECT 1 FROM before b WHERE b.customer_id = a.customer_id
       AND b.__effective_from_date = a.__effective_from_date AND b.__is_active = 0
       AND b.__effective_to_date = a.__effective_to_date AND NOT {_differs(HIST_TRACKED, 'a', 'b')})) AS hard_delete,
  (SELECT count(*) FROM before WHERE __is_active = 0) AS inactive"""
