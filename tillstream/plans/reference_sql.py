"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a standalone query over the landed tables registered as
views under their own names; the tests compare the Spark jobs with them.
They are written for clarity on small data, not for speed.
"""

from __future__ import annotations

# Log rows: each message once; a JSON object with an object `common` and a
# numeric `ts` (seconds below 10^10, else milliseconds).
LOG_ROWS = """
msg AS (SELECT DISTINCT seq, value FROM app_log),
parsed AS (SELECT seq, TRY_CAST(value AS JSON) AS j FROM msg),
logs AS (
  SELECT seq,
    j->'common'->>'mid' AS mid, j->'common'->>'uid' AS uid, j->'common'->>'sid' AS sid,
    j->'common'->>'ar' AS ar, j->'common'->>'ba' AS ba, j->'common'->>'ch' AS ch,
    j->'common'->>'md' AS md, j->'common'->>'os' AS os, j->'common'->>'vc' AS vc,
    j->'common'->>'is_new' AS is_new,
    json_type(j->'page') = 'OBJECT' AS has_page,
    COALESCE(json_type(j->'start') = 'OBJECT', false) AS has_start,
    COALESCE(json_type(j->'err') = 'OBJECT', false) AS has_err,
    CASE WHEN json_type(j->'page') = 'OBJECT' THEN j->'page'->>'page_id' END AS page_id,
    CASE WHEN json_type(j->'page') = 'OBJECT' THEN j->'page'->>'last_page_id' END AS last_page_id,
    CASE WHEN json_type(j->'page') = 'OBJECT' THEN j->'page'->>'item' END AS item,
    CASE WHEN json_type(j->'page') = 'OBJECT' THEN j->'page'->>'item_type' END AS item_type,
    CASE WHEN json_type(j->'page'->'during_time') IN ('UBIGINT', 'BIGINT')
         THEN CAST(j->'page'->>'during_time' AS BIGINT) END AS during_time,
    j,
    CAST(trunc(CASE WHEN CAST(j->>'ts' AS DOUBLE) < 1e10 THEN CAST(j->>'ts' AS DOUBLE) * 1000
                    ELSE CAST(j->>'ts' AS DOUBLE) END) AS BIGINT) AS ts
  FROM parsed
  WHERE json_type(j) = 'OBJECT' AND json_type(j->'common') = 'OBJECT'
    AND json_type(j->'ts') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
),
first_dates AS (
  SELECT mid, CASE WHEN is_new = '1' THEN d ELSE d - INTERVAL 1 DAY END::DATE AS first_date FROM (
    SELECT mid, is_new, CAST(epoch_ms(ts) AS DATE) AS d,
           row_number() OVER (PARTITION BY mid ORDER BY ts, seq) AS rn FROM logs) WHERE rn = 1
),
repaired AS (
  SELECT l.* REPLACE (CASE WHEN l.is_new = '1' AND CAST(epoch_ms(l.ts) AS DATE) <> f.first_date
                           THEN '0' ELSE l.is_new END AS is_new),
         l.is_new AS is_new_sent
  FROM logs l LEFT JOIN first_dates f ON l.mid IS NOT DISTINCT FROM f.mid
),
pages AS (SELECT * FROM repaired WHERE has_page AND NOT has_start)
"""


def _with(body: str) -> str:
    return "WITH " + LOG_ROWS + body


TRAFFIC_LOG_SPLIT = _with("""
SELECT seq, mid, uid, sid, ar, ba, ch, md, os, vc, is_new, page_id, last_page_id, item, item_type,
       during_time, ts FROM pages
""")

DIRTY_LOG_QUARANTINE = _with("""
SELECT seq, value FROM msg WHERE seq NOT IN (SELECT seq FROM logs)
""")

START_LOG_FACTS = _with("""
SELECT seq, mid, uid, ch, os, vc, is_new_sent AS is_new, j->'start'->>'entry' AS entry,
       j->'start'->>'open_ad_id' AS open_ad_id,
       TRY_CAST(j->'start'->>'loading_time' AS BIGINT) AS loading_time,
       TRY_CAST(j->'start'->>'open_ad_ms' AS BIGINT) AS open_ad_ms,
       TRY_CAST(j->'start'->>'open_ad_skip_ms' AS BIGINT) AS open_ad_skip_ms, ts
FROM repaired WHERE has_start
""")

ERROR_LOG_FACTS = _with("""
SELECT seq, mid, uid, CASE WHEN has_start THEN NULL ELSE page_id END AS page_id, has_start AS is_start,
       j->'err'->>'error_code' AS error_code, j->'err'->>'msg' AS msg, ts
FROM logs WHERE has_err
""")

DISPLAY_FACTS = _with("""
SELECT seq, CAST(i - 1 AS INTEGER) AS display_index, mid, uid, page_id, last_page_id,
       j->'displays'->(i - 1)->>'item' AS item, j->'displays'->(i - 1)->>'item_type' AS item_type,
       TRY_CAST(j->'displays'->(i - 1)->>'pos_id' AS INTEGER) AS pos_id,
       TRY_CAST(j->'displays'->(i - 1)->>'pos_seq' AS INTEGER) AS pos_seq, ts
FROM logs, range(1, CAST(COALESCE(json_array_length(j->'displays'), 0) AS BIGINT) + 1) AS r(i)
WHERE NOT has_start AND json_type(j->'displays') = 'ARRAY'
""")

ACTION_FACTS = _with("""
SELECT seq, CAST(i - 1 AS INTEGER) AS action_index, mid, uid, page_id,
       j->'actions'->(i - 1)->>'action_id' AS action_id, j->'actions'->(i - 1)->>'item' AS item,
       j->'actions'->(i - 1)->>'item_type' AS item_type,
       TRY_CAST(j->'actions'->(i - 1)->>'ts' AS BIGINT) AS action_ts
FROM logs, range(1, CAST(COALESCE(json_array_length(j->'actions'), 0) AS BIGINT) + 1) AS r(i)
WHERE NOT has_start AND json_type(j->'actions') = 'ARRAY'
""")

REPAIR_NEW_VISITOR_FLAG = _with("""
SELECT seq, mid, is_new_sent, is_new, is_new_sent IS DISTINCT FROM is_new AS changed FROM repaired
""")

EVENT_TIME_NORMALIZE = """
WITH msg AS (SELECT DISTINCT seq, arrival, value FROM app_log),
obj AS (SELECT seq, arrival, TRY_CAST(value AS JSON) AS j FROM msg),
t AS (
  SELECT seq, arrival,
         CASE WHEN json_type(j->'ts') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j->>'ts' AS DOUBLE) END AS ts
  FROM obj WHERE json_type(j) = 'OBJECT'
),
e AS (SELECT *, CAST(trunc(CASE WHEN ts < 1e10 THEN ts * 1000 ELSE ts END) AS BIGINT) AS et_ms FROM t)
SELECT seq, CASE WHEN ts IS NULL THEN NULL WHEN ts < 1e10 THEN 's' ELSE 'ms' END AS ts_unit,
       epoch_ms(et_ms) AS et, CAST(arrival AS TIMESTAMP) AS arrival,
       epoch_ms(CAST(arrival AS TIMESTAMP)) - et_ms AS lag_ms
FROM e
"""

FIRST_VISIT_PER_DAY = _with("""
SELECT mid, visit_date, seq, epoch_ms(ts) AS et, page_id FROM (
  SELECT *, CAST(epoch_ms(ts) AS DATE) AS visit_date,
         row_number() OVER (PARTITION BY mid, CAST(epoch_ms(ts) AS DATE) ORDER BY ts, seq) AS rn FROM pages)
WHERE rn = 1
""")

TRAFFIC_CHANNEL_WINDOW = _with(""",
flagged AS (
  SELECT *, ts - (ts % 10000) AS w,
         row_number() OVER (PARTITION BY mid, CAST(epoch_ms(ts) AS DATE) ORDER BY ts, seq) = 1 AS is_uv
  FROM pages
)
SELECT strftime(epoch_ms(w), '%Y-%m-%d %H:%M:%S') AS stt, strftime(epoch_ms(w + 10000), '%Y-%m-%d %H:%M:%S') AS edt,
       CAST(epoch_ms(w) AS DATE) AS cur_date, vc, ch, ar, is_new,
       CAST(count_if(is_uv) AS BIGINT) AS uv_ct,
       CAST(count_if(last_page_id IS NULL OR last_page_id = '') AS BIGINT) AS sv_ct,
       CAST(count(*) AS BIGINT) AS pv_ct, CAST(COALESCE(sum(during_time), 0) AS BIGINT) AS dur_sum
FROM flagged GROUP BY w, vc, ch, ar, is_new
""")

TRAFFIC_CHANNEL_WINDOW_DAILY_ROLLUP = """
SELECT cur_date, vc, ch, ar, is_new, CAST(sum(uv_ct) AS BIGINT) AS uv_ct, CAST(sum(sv_ct) AS BIGINT) AS sv_ct,
       CAST(sum(pv_ct) AS BIGINT) AS pv_ct, CAST(sum(dur_sum) AS BIGINT) AS dur_sum
FROM (""" + TRAFFIC_CHANNEL_WINDOW + ") GROUP BY cur_date, vc, ch, ar, is_new"

HOME_DETAIL_VISITOR_WINDOW = _with(""",
visits AS (
  SELECT *, ts - (ts % 3000) AS w FROM (
    SELECT *, row_number() OVER (PARTITION BY mid, page_id, CAST(epoch_ms(ts) AS DATE) ORDER BY ts, seq) AS rn
    FROM pages WHERE page_id IN ('home', 'good_detail')) WHERE rn = 1
)
SELECT strftime(epoch_ms(w), '%Y-%m-%d %H:%M:%S') AS stt, strftime(epoch_ms(w + 3000), '%Y-%m-%d %H:%M:%S') AS edt,
       CAST(epoch_ms(w) AS DATE) AS cur_date,
       CAST(count_if(page_id = 'home') AS BIGINT) AS home_uv_ct,
       CAST(count_if(page_id = 'good_detail') AS BIGINT) AS good_detail_uv_ct
FROM visits GROUP BY w
""")

_LOGIN_DAYS = """,
logins AS (SELECT * FROM pages WHERE uid IS NOT NULL AND uid <> ''
           AND (last_page_id IS NULL OR last_page_id = '' OR last_page_id = 'login')),
days AS (
  SELECT uid, d AS login_date, ts, lag(d) OVER (PARTITION BY uid ORDER BY d) AS previous_login_date FROM (
    SELECT *, CAST(epoch_ms(ts) AS DATE) AS d,
           row_number() OVER (PARTITION BY uid, CAST(epoch_ms(ts) AS DATE) ORDER BY ts, seq) AS rn FROM logins)
  WHERE rn = 1
)
"""

USER_LOGIN_WINDOW = _with(_LOGIN_DAYS + """
SELECT strftime(epoch_ms(w), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(epoch_ms(w + 10800000), '%Y-%m-%d %H:%M:%S') AS edt, CAST(epoch_ms(w) AS DATE) AS cur_date,
       CAST(count_if(COALESCE(login_date - previous_login_date >= 8, false)) AS BIGINT) AS back_ct,
       CAST(count(*) AS BIGINT) AS uu_ct
FROM (SELECT *, ts - (ts % 10800000) AS w FROM days) GROUP BY w
""")

RETURNING_LOGIN_USERS = _with(_LOGIN_DAYS + """
SELECT uid, login_date, previous_login_date, CAST(login_date - previous_login_date AS INTEGER) AS gap_days,
       COALESCE(login_date - previous_login_date >= 8, false) AS is_returning
FROM days
""")

PAGE_PATH_TRANSITIONS = _with("""
SELECT CAST(epoch_ms(ts) AS DATE) AS visit_date, NULLIF(last_page_id, '') AS from_page, page_id AS to_page,
       CAST(count(*) AS BIGINT) AS transitions
FROM pages GROUP BY ALL
""")

SESSION_PAGE_STATS = _with("""
SELECT sid,
  arg_min(mid, (ts, seq)) AS mid,
  arg_min(uid, (ts, seq)) FILTER (WHERE uid IS NOT NULL AND uid <> '') AS uid,
  epoch_ms(min(ts)) AS started_at, epoch_ms(max(ts)) AS ended_at,
  arg_min(page_id, (ts, seq)) FILTER (WHERE has_page AND NOT has_start) AS entry_page,
  CAST(count_if(has_page AND NOT has_start) AS BIGINT) AS page_ct,
  CAST(count_if(has_start) AS BIGINT) AS start_ct,
  CAST(COALESCE(sum(during_time) FILTER (WHERE has_page AND NOT has_start), 0) AS BIGINT) AS dur_sum
FROM logs WHERE sid IS NOT NULL GROUP BY sid
""")

DAILY_NEW_VS_RETURNING_DEVICES = _with(""",
firsts AS (
  SELECT * FROM (SELECT *, CAST(epoch_ms(ts) AS DATE) AS visit_date,
    row_number() OVER (PARTITION BY mid, CAST(epoch_ms(ts) AS DATE) ORDER BY ts, seq) AS rn FROM pages)
  WHERE rn = 1
)
SELECT visit_date, ch, CAST(count(*) AS BIGINT) AS active_devices,
       CAST(count_if(is_new = '1') AS BIGINT) AS new_devices,
       CAST(count_if(is_new IS DISTINCT FROM '1') AS BIGINT) AS returning_devices
FROM firsts GROUP BY visit_date, ch
""")


# Change envelopes of one landed change log, each message once; images are
# JSON objects (null when absent or not an object).
def _changes(log: str, name: str = "cdc") -> str:
    return f"""
{name}_msg AS (SELECT DISTINCT seq, arrival, value FROM {log}),
{name} AS (
  SELECT seq, CAST(arrival AS TIMESTAMP) AS arrival, value, j->'source'->>'db' AS db, j->'source'->>'table' AS tbl,
         j->>'op' AS op,
         CASE WHEN json_type(j->'before') = 'OBJECT' THEN j->'before' END AS bf,
         CASE WHEN json_type(j->'after') = 'OBJECT' THEN j->'after' END AS af,
         CASE WHEN json_type(j->'ts_ms') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'ts_ms' AS BIGINT) END AS ts_ms
  FROM (SELECT *, TRY_CAST(value AS JSON) AS j FROM {name}_msg) WHERE json_type(j) = 'OBJECT'
)"""


def _latest(name: str, table: str, key: str = "id", src: str = "cdc") -> str:
    """Latest version per key of one shop table: the last change by seq; a delete removes it."""
    return f"""
{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY seq DESC) AS rn FROM (
      SELECT *, CASE WHEN op = 'd' THEN bf->>'{key}' ELSE af->>'{key}' END AS k FROM {src}
      WHERE db = 'shop' AND tbl = '{table}' AND op IN ('r', 'c', 'u', 'd')
        AND COALESCE(len(json_keys(CASE WHEN op = 'd' THEN bf ELSE af END)) > 0, false))
    WHERE k IS NOT NULL)
  WHERE rn = 1 AND op <> 'd'
)"""


# Current dimension source rows, merged cell by cell after the last delete.
_MERGED_DIMS = _changes("dim_change_log", "dcdc") + """,
drows AS (
  SELECT seq, tbl, op, CASE WHEN op = 'd' THEN bf ELSE af END AS img,
         CASE WHEN tbl = 'base_dic' THEN (CASE WHEN op = 'd' THEN bf ELSE af END)->>'dic_code'
              ELSE (CASE WHEN op = 'd' THEN bf ELSE af END)->>'id' END AS row_key
  FROM dcdc WHERE op IN ('r', 'c', 'u', 'd') AND tbl IS NOT NULL
),
dkeys AS (
  SELECT tbl, row_key, max(seq) FILTER (WHERE op = 'd') AS last_d, max(seq) FILTER (WHERE op <> 'd') AS last_c
  FROM drows WHERE row_key IS NOT NULL GROUP BY tbl, row_key
),
dcells AS (
  SELECT r.tbl, r.row_key, k.key AS field, arg_max(r.img->>k.key, r.seq) AS value
  FROM drows r, LATERAL (SELECT unnest(json_keys(r.img)) AS key) k
  WHERE r.op <> 'd' AND r.row_key IS NOT NULL AND (r.img->>k.key) IS NOT NULL AND (r.img->>k.key) <> ''
    AND r.seq > COALESCE((SELECT last_d FROM dkeys x WHERE x.tbl = r.tbl AND x.row_key = r.row_key), -1)
  GROUP BY ALL
),
merged AS (
  SELECT k.tbl AS source_table, k.row_key,
         COALESCE(map_from_entries(list({'key': c.field, 'value': c.value}) FILTER (WHERE c.field IS NOT NULL)),
                  MAP {}::MAP(VARCHAR, VARCHAR)) AS cells
  FROM dkeys k LEFT JOIN dcells c ON c.tbl = k.tbl AND c.row_key = k.row_key
  WHERE k.last_c IS NOT NULL AND (k.last_d IS NULL OR k.last_c > k.last_d)
  GROUP BY k.tbl, k.row_key
),
dic AS (SELECT row_key AS dic_code, cells['dic_name'] AS dic_name FROM merged WHERE source_table = 'base_dic')"""

MERGE_DIM_CHANGES = "WITH " + _MERGED_DIMS + "\nSELECT source_table, row_key, cells FROM merged"

_RULES = _changes("rule_change_log", "rcdc") + """,
rimg AS (SELECT seq, tbl, op, ts_ms, CASE WHEN op = 'd' THEN bf ELSE af END AS img FROM rcdc),
dim_rules AS (
  SELECT img->>'source_table' AS source_table, img->>'sink_table' AS sink_table,
         img->>'sink_family' AS sink_family, img->>'sink_columns' AS sink_columns,
         img->>'sink_row_key' AS sink_row_key
  FROM (SELECT *, row_number() OVER (PARTITION BY img->>'source_table' ORDER BY seq DESC) AS rn
        FROM rimg WHERE tbl = 'table_process_dim' AND img->>'source_table' IS NOT NULL)
  WHERE rn = 1 AND op <> 'd'
),
fact_rule_changes AS (
  SELECT seq, op, ts_ms AS rule_ts, img->>'source_table' AS source_table,
         CASE img->>'source_type' WHEN 'insert' THEN 'c' WHEN 'update' THEN 'u' WHEN 'delete' THEN 'd'
              ELSE img->>'source_type' END AS source_type,
         img->>'sink_table' AS sink_table, img->>'sink_columns' AS sink_columns
  FROM rimg WHERE tbl = 'table_process_dwd' AND img->>'source_table' IS NOT NULL
),
fact_rules AS (
  SELECT source_table, source_type, sink_table, sink_columns FROM (
    SELECT *, row_number() OVER (PARTITION BY source_table, source_type ORDER BY seq DESC) AS rn
    FROM fact_rule_changes) WHERE rn = 1 AND op <> 'd'
)"""

CURRENT_DIM_RULES = "WITH " + _RULES + "\nSELECT * FROM dim_rules"
CURRENT_FACT_RULES = "WITH " + _RULES + "\nSELECT * FROM fact_rules"

DIM_TABLES_FROM_CHANGES = "WITH " + _RULES + "," + _changes("dim_change_log", "dcdc") + "," + _changes(
    "change_log", "bcdc") + """,
both_logs AS (SELECT 0 AS log, * FROM dcdc UNION ALL SELECT 1 AS log, * FROM bcdc),
routed AS (
  SELECT c.log, c.seq, c.op, r.sink_table, (CASE WHEN c.op = 'd' THEN c.bf ELSE c.af END) AS img,
         (CASE WHEN c.op = 'd' THEN c.bf ELSE c.af END)->>r.sink_row_key AS row_key, r.sink_columns
  FROM both_logs c JOIN dim_rules r ON c.tbl = r.source_table
  WHERE c.db = 'shop' AND c.op IN ('r', 'c', 'u', 'd')
    AND COALESCE(len(json_keys(CASE WHEN c.op = 'd' THEN c.bf ELSE c.af END)) > 0, false)
),
keys AS (
  SELECT sink_table, row_key, max((log, seq)) FILTER (WHERE op = 'd') AS last_d,
         max((log, seq)) FILTER (WHERE op <> 'd') AS last_c
  FROM routed WHERE row_key IS NOT NULL GROUP BY ALL
),
cells AS (
  SELECT r.sink_table, r.row_key, k.key AS field, arg_max(r.img->>k.key, (r.log, r.seq)) AS value
  FROM routed r, LATERAL (SELECT unnest(json_keys(r.img)) AS key) k, keys x
  WHERE x.sink_table = r.sink_table AND x.row_key = r.row_key
    AND r.op <> 'd' AND list_contains(string_split(r.sink_columns, ','), k.key)
    AND (r.img->>k.key) IS NOT NULL AND (r.img->>k.key) <> ''
    AND (x.last_d IS NULL OR (r.log, r.seq) > x.last_d)
  GROUP BY ALL
)
SELECT k.sink_table, k.row_key,
       COALESCE(map_from_entries(list({'key': c.field, 'value': c.value}) FILTER (WHERE c.field IS NOT NULL)),
                MAP {}::MAP(VARCHAR, VARCHAR)) AS cells
FROM keys k LEFT JOIN cells c ON c.sink_table = k.sink_table AND c.row_key = k.row_key
WHERE k.last_c IS NOT NULL AND (k.last_d IS NULL OR k.last_c > k.last_d)
GROUP BY k.sink_table, k.row_key
"""

_ORDER_DETAIL = _changes("change_log") + "," + _latest("od", "order_detail") + "," + _latest(
    "oi", "order_info") + "," + _latest("oda", "order_detail_activity", "order_detail_id") + "," + _latest(
    "odc", "order_detail_coupon", "order_detail_id") + """,
detail AS (
  SELECT od.k AS id, od.af->>'order_id' AS order_id, oi.af->>'user_id' AS user_id, od.af->>'sku_id' AS sku_id,
         od.af->>'sku_name' AS sku_name, oi.af->>'province_id' AS province_id,
         oda.af->>'activity_id' AS activity_id, oda.af->>'activity_rule_id' AS activity_rule_id,
         odc.af->>'coupon_id' AS coupon_id,
         CAST(epoch_ms(TRY_CAST(od.af->>'create_time' AS BIGINT)) AS DATE) AS date_id,
         epoch_ms(TRY_CAST(od.af->>'create_time' AS BIGINT)) AS create_time,
         TRY_CAST(od.af->>'sku_num' AS INTEGER) AS sku_num,
         CAST(TRY_CAST(od.af->>'sku_num' AS DECIMAL(16, 2)) * TRY_CAST(od.af->>'order_price' AS DECIMAL(16, 2))
              AS DECIMAL(33, 4)) AS split_original_amount,
         TRY_CAST(od.af->>'split_activity_amount' AS DECIMAL(16, 2)) AS split_activity_amount,
         TRY_CAST(od.af->>'split_coupon_amount' AS DECIMAL(16, 2)) AS split_coupon_amount,
         TRY_CAST(od.af->>'split_total_amount' AS DECIMAL(16, 2)) AS split_total_amount,
         od.ts_ms, od.arrival
  FROM od JOIN oi ON od.af->>'order_id' = oi.k
  LEFT JOIN oda ON oda.k = od.k LEFT JOIN odc ON odc.k = od.k
)"""

_DETAIL_COLUMNS = """id, order_id, user_id, sku_id, sku_name, province_id, activity_id, activity_rule_id, coupon_id,
       date_id, create_time, sku_num, split_original_amount, split_activity_amount, split_coupon_amount,
       split_total_amount, ts_ms"""

ORDER_DETAIL_FACTS = "WITH " + _ORDER_DETAIL + "\nSELECT " + _DETAIL_COLUMNS + " FROM detail"

CART_ADD_FACTS = "WITH " + _changes("change_log") + """
SELECT seq, af->>'id' AS id, af->>'user_id' AS user_id, af->>'sku_id' AS sku_id, sku_num, ts_ms AS ts FROM (
  SELECT *, CASE WHEN op = 'c' THEN TRY_CAST(af->>'sku_num' AS INTEGER)
                 ELSE TRY_CAST(af->>'sku_num' AS INTEGER) - TRY_CAST(bf->>'sku_num' AS INTEGER) END AS sku_num
  FROM cdc WHERE db = 'shop' AND tbl = 'cart_info' AND op IN ('c', 'u') AND COALESCE(len(json_keys(af)) > 0, false))
WHERE sku_num > 0
"""

_TRANSITIONS = """
SELECT * FROM cdc WHERE db = 'shop' AND tbl = '{table}' AND op = 'u' AND COALESCE(len(json_keys(af)) > 0, false)
  AND bf->>'{col}' IS NOT NULL AND af->>'{col}' IS NOT NULL AND bf->>'{col}' <> af->>'{col}' {extra}
"""

STATUS_TRANSITIONS = "WITH " + _changes("change_log") + ", t AS (" + _TRANSITIONS.format(
    table="order_info", col="order_status", extra="") + """)
SELECT seq, af->>'id' AS order_id, bf->>'order_status' AS from_status, af->>'order_status' AS to_status,
       epoch_ms(TRY_CAST(af->>'operate_time' AS BIGINT)) AS operate_time, ts_ms FROM t
"""

USER_MEASUREMENTS = "WITH " + _changes("change_log") + """
SELECT seq, af->>'uid' AS uid, af->>'height' AS height, af->>'unit_height' AS unit_height, af->>'weight' AS weight,
       af->>'unit_weight' AS unit_weight, TRY_CAST(af->>'create_ts' AS BIGINT) AS create_ts, ts_ms
FROM cdc WHERE db = 'shop' AND tbl = 'user_info_sup_msg' AND op IN ('r', 'c') AND af->>'uid' IS NOT NULL
"""

COMMENT_FACTS = "WITH " + _MERGED_DIMS + "," + _changes("change_log") + """
SELECT af->>'id' AS id, af->>'user_id' AS user_id, af->>'sku_id' AS sku_id, af->>'appraise' AS appraise,
       dic.dic_name AS appraise_name, af->>'comment_txt' AS comment_txt, ts_ms
FROM cdc JOIN dic ON dic.dic_code = af->>'appraise'
WHERE db = 'shop' AND tbl = 'comment_info' AND op = 'c' AND COALESCE(len(json_keys(af)) > 0, false)
"""

ORDER_CANCEL_FACTS = "WITH " + _ORDER_DETAIL + ", t AS (" + _TRANSITIONS.format(
    table="order_info", col="order_status", extra="AND af->>'order_status' = '1003'") + """)
SELECT d.id, d.order_id, d.user_id, d.sku_id, d.sku_name, d.province_id, d.activity_id, d.activity_rule_id,
       d.coupon_id, CAST(epoch_ms(TRY_CAST(t.af->>'operate_time' AS BIGINT)) AS DATE) AS date_id,
       epoch_ms(TRY_CAST(t.af->>'operate_time' AS BIGINT)) AS cancel_time, d.sku_num, d.split_original_amount,
       d.split_activity_amount, d.split_coupon_amount, d.split_total_amount, t.ts_ms AS ts
FROM detail d JOIN t ON d.order_id = t.af->>'id' WHERE abs(d.ts_ms - t.ts_ms) <= 1805000
"""

_PAYMENTS = "WITH " + _ORDER_DETAIL + "," + _MERGED_DIMS + ", t AS (" + _TRANSITIONS.format(
    table="payment_info", col="payment_status", extra="AND af->>'payment_status' = '1602'") + """)
SELECT d.id AS order_detail_id, d.order_id, d.user_id, d.sku_id, d.sku_name, d.province_id, d.activity_id,
       d.activity_rule_id, d.coupon_id, t.af->>'payment_type' AS payment_type_code, dic.dic_name AS payment_type_name,
       epoch_ms(TRY_CAST(t.af->>'callback_time' AS BIGINT)) AS callback_time, d.sku_num, d.split_original_amount,
       d.split_activity_amount, d.split_coupon_amount, d.split_total_amount AS split_payment_amount, t.ts_ms
FROM t JOIN detail d ON d.order_id = t.af->>'order_id' JOIN dic ON dic.dic_code = t.af->>'payment_type'
"""

PAYMENT_SUCCESS_FACTS = _PAYMENTS
PAYMENT_WITHIN_WINDOW = _PAYMENTS + "WHERE d.ts_ms BETWEEN t.ts_ms - 1800000 AND t.ts_ms + 5000\n"

_REFUNDS = _ORDER_DETAIL + "," + _MERGED_DIMS + "," + _latest("ori", "order_refund_info") + """,
refunds AS (
  SELECT r.k AS id, r.af->>'user_id' AS user_id, r.af->>'order_id' AS order_id, r.af->>'sku_id' AS sku_id,
         oi.af->>'province_id' AS province_id,
         CAST(epoch_ms(TRY_CAST(r.af->>'create_time' AS BIGINT)) AS DATE) AS date_id,
         epoch_ms(TRY_CAST(r.af->>'create_time' AS BIGINT)) AS create_time,
         r.af->>'refund_type' AS refund_type_code, t1.dic_name AS refund_type_name,
         r.af->>'refund_reason_type' AS refund_reason_type_code, t2.dic_name AS refund_reason_type_name,
         r.af->>'refund_reason_txt' AS refund_reason_txt, TRY_CAST(r.af->>'refund_num' AS INTEGER) AS refund_num,
         TRY_CAST(r.af->>'refund_amount' AS DECIMAL(16, 2)) AS refund_amount, r.ts_ms
  FROM ori r JOIN oi ON oi.k = r.af->>'order_id'
  JOIN dic t1 ON t1.dic_code = r.af->>'refund_type' JOIN dic t2 ON t2.dic_code = r.af->>'refund_reason_type'
)"""

ORDER_REFUND_FACTS = "WITH " + _REFUNDS + "\nSELECT * FROM refunds"

PROVINCE_ORDER_WINDOW = "WITH " + _ORDER_DETAIL + "," + _MERGED_DIMS + """
SELECT strftime(epoch_ms(w), '%Y-%m-%d %H:%M:%S') AS stt, strftime(epoch_ms(w + 10000), '%Y-%m-%d %H:%M:%S') AS edt,
       CAST(epoch_ms(w) AS DATE) AS cur_date, a.province_id, m.cells['name'] AS province_name, order_count,
       order_amount
FROM (SELECT ts_ms - (ts_ms % 10000) AS w, province_id, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
             CAST(COALESCE(sum(split_total_amount), 0) AS DECIMAL(38, 2)) AS order_amount
      FROM detail GROUP BY ALL) a
LEFT JOIN merged m ON m.source_table = 'base_province' AND m.row_key = a.province_id
"""

_SKU_NAMES = """,
dim AS (SELECT source_table AS t, row_key AS id, cells FROM merged),
sku_names AS (
  SELECT s.id AS sku_id, s.cells['sku_name'] AS sku_name, s.cells['spu_id'] AS spu_id, s.cells['tm_id'] AS tm_id,
         s.cells['category3_id'] AS category3_id, p.cells['spu_name'] AS spu_name, tm.cells['tm_name'] AS tm_name,
         c3.cells['name'] AS category3_name, c3.cells['category2_id'] AS category2_id,
         c2.cells['name'] AS category2_name, c2.cells['category1_id'] AS category1_id,
         c1.cells['name'] AS category1_name
  FROM (SELECT * FROM dim WHERE t = 'sku_info') s
  LEFT JOIN (SELECT * FROM dim WHERE t = 'spu_info') p ON p.id = s.cells['spu_id']
  LEFT JOIN (SELECT * FROM dim WHERE t = 'base_trademark') tm ON tm.id = s.cells['tm_id']
  LEFT JOIN (SELECT * FROM dim WHERE t = 'base_category3') c3 ON c3.id = s.cells['category3_id']
  LEFT JOIN (SELECT * FROM dim WHERE t = 'base_category2') c2 ON c2.id = c3.cells['category2_id']
  LEFT JOIN (SELECT * FROM dim WHERE t = 'base_category1') c1 ON c1.id = c2.cells['category1_id']
)"""

SKU_ORDER_WINDOW = "WITH " + _ORDER_DETAIL + "," + _MERGED_DIMS + _SKU_NAMES + """
SELECT strftime(epoch_ms(w), '%Y-%m-%d %H:%M:%S') AS stt, strftime(epoch_ms(w + 10000), '%Y-%m-%d %H:%M:%S') AS edt,
       CAST(epoch_ms(w) AS DATE) AS cur_date, n.tm_id AS trademark_id, n.tm_name AS trademark_name,
       n.category1_id, n.category1_name, n.category2_id, n.category2_name, n.category3_id, n.category3_name,
       a.sku_id, n.sku_name, n.spu_id, n.spu_name, original_amount, activity_reduce_amount, coupon_reduce_amount,
       order_amount
FROM (SELECT ts_ms - (ts_ms % 10000) AS w, sku_id,
             CAST(COALESCE(sum(split_original_amount), 0) AS DECIMAL(38, 4)) AS original_amount,
             CAST(COALESCE(sum(split_activity_amount), 0) AS DECIMAL(38, 2)) AS activity_reduce_amount,
             CAST(COALESCE(sum(split_coupon_amount), 0) AS DECIMAL(38, 2)) AS coupon_reduce_amount,
             CAST(COALESCE(sum(split_total_amount), 0) AS DECIMAL(38, 2)) AS order_amount
      FROM detail GROUP BY ALL) a
LEFT JOIN sku_names n ON n.sku_id = a.sku_id
"""

SKU_ORDER_ARRIVAL_WINDOW = "WITH " + _ORDER_DETAIL + """
SELECT strftime(epoch_ms(w), '%Y-%m-%d %H:%M:%S') AS stt, strftime(epoch_ms(w + 10000), '%Y-%m-%d %H:%M:%S') AS edt,
       sku_id, CAST(count(*) AS BIGINT) AS line_count,
       CAST(COALESCE(sum(split_total_amount), 0) AS DECIMAL(38, 2)) AS order_amount
FROM (SELECT *, epoch_ms(arrival) - (epoch_ms(arrival) % 10000) AS w FROM detail) GROUP BY w, sku_id
"""

CATEGORY_HIERARCHY = "WITH " + _MERGED_DIMS + """
SELECT CAST(c3.row_key AS BIGINT) AS id, c3.cells['name'] AS b3name, CAST(c2.row_key AS BIGINT) AS category2_id,
       c2.cells['name'] AS b2name, CAST(c1.row_key AS BIGINT) AS category1_id, c1.cells['name'] AS b1name
FROM merged c3 JOIN merged c2 ON c2.source_table = 'base_category2' AND c2.row_key = c3.cells['category2_id']
JOIN merged c1 ON c1.source_table = 'base_category1' AND c1.row_key = c2.cells['category1_id']
WHERE c3.source_table = 'base_category3'
"""

RETRACTED_ORDER_LINE_CHANGES = "WITH " + _changes("change_log") + """,
v AS (
  SELECT seq, af->>'id' AS id, af->>'sku_id' AS sku_id, TRY_CAST(af->>'split_total_amount' AS DECIMAL(16, 2)) AS amt,
         ts_ms, lag(af->>'sku_id') OVER w AS p_sku, lag(TRY_CAST(af->>'split_total_amount' AS DECIMAL(16, 2))) OVER w AS p_amt,
         lag(ts_ms) OVER w AS p_ts, lag(seq) OVER w AS p_seq
  FROM cdc WHERE db = 'shop' AND tbl = 'order_detail' AND op IN ('r', 'c', 'u')
    AND COALESCE(len(json_keys(af)) > 0, false) AND af->>'id' IS NOT NULL
  WINDOW w AS (PARTITION BY af->>'id' ORDER BY seq)
)
SELECT seq, id, sku_id, 1 AS sign, CAST(COALESCE(amt, 0) AS DECIMAL(17, 2)) AS amount, ts_ms FROM v
UNION ALL
SELECT seq, id, p_sku, -1, CAST(-COALESCE(p_amt, 0) AS DECIMAL(17, 2)), p_ts FROM v WHERE p_seq IS NOT NULL
"""

ORDER_TO_PAYMENT_LATENCY = "WITH " + _changes("change_log") + "," + _latest("oi", "order_info") + ", t AS (" + \
    _TRANSITIONS.format(table="payment_info", col="payment_status", extra="AND af->>'payment_status' = '1602'") + """),
first_pay AS (
  SELECT af->>'order_id' AS order_id,
         arg_min(af->>'payment_type', (TRY_CAST(af->>'callback_time' AS BIGINT), seq)) AS payment_type,
         min(TRY_CAST(af->>'callback_time' AS BIGINT)) AS paid
  FROM t WHERE TRY_CAST(af->>'callback_time' AS BIGINT) IS NOT NULL GROUP BY 1
)
SELECT p.order_id, oi.af->>'user_id' AS user_id, p.payment_type,
       epoch_ms(TRY_CAST(oi.af->>'create_time' AS BIGINT)) AS created_at, epoch_ms(p.paid) AS paid_at,
       p.paid - TRY_CAST(oi.af->>'create_time' AS BIGINT) AS latency_ms
FROM first_pay p JOIN oi ON oi.k = p.order_id
"""

COMMENT_RATING_BY_SKU = "WITH " + _MERGED_DIMS + "," + _changes("change_log") + """,
c AS (SELECT af->>'sku_id' AS sku_id, af->>'appraise' AS appraise FROM cdc JOIN dic ON dic.dic_code = af->>'appraise'
      WHERE db = 'shop' AND tbl = 'comment_info' AND op = 'c' AND COALESCE(len(json_keys(af)) > 0, false))
SELECT sku_id, CAST(count(*) AS BIGINT) AS comment_ct, CAST(count_if(appraise = '1201') AS BIGINT) AS good_ct,
       CAST(count_if(appraise = '1202') AS BIGINT) AS fair_ct, CAST(count_if(appraise = '1203') AS BIGINT) AS poor_ct,
       CAST(count_if(appraise = '1204') AS BIGINT) AS auto_ct,
       CAST(count_if(appraise = '1201') AS DOUBLE) / count(*) AS good_share
FROM c GROUP BY sku_id
"""

PROVINCE_DAILY_NET_SALES = "WITH " + _REFUNDS + """,
a AS (
  SELECT date_id, province_id, CAST(COALESCE(sum(o), 0) AS DECIMAL(38, 2)) AS order_amount,
         CAST(COALESCE(sum(r), 0) AS DECIMAL(38, 2)) AS refund_amount FROM (
    SELECT date_id, province_id, split_total_amount AS o, NULL AS r FROM detail
    UNION ALL SELECT date_id, province_id, NULL, refund_amount FROM refunds) GROUP BY ALL
)
SELECT a.date_id, a.province_id, m.cells['name'] AS province_name, order_amount, refund_amount,
       CAST(order_amount - refund_amount AS DECIMAL(38, 2)) AS net_amount
FROM a LEFT JOIN merged m ON m.source_table = 'base_province' AND m.row_key = a.province_id
"""

_AGE = """
  CAST(year(DATE '2026-03-23') - year({b}) - CASE WHEN strftime(DATE '2026-03-23', '%m%d') < strftime({b}, '%m%d')
       THEN 1 ELSE 0 END AS INTEGER) AS age,
  CAST(year({b}) // 10 * 10 AS INTEGER) AS decade,
  CASE WHEN {b} IS NULL THEN NULL
       WHEN strftime({b}, '%m%d') >= '1222' THEN '摩羯座' WHEN strftime({b}, '%m%d') >= '1123' THEN '射手座'
       WHEN strftime({b}, '%m%d') >= '1024' THEN '天蝎座' WHEN strftime({b}, '%m%d') >= '0923' THEN '天秤座'
       WHEN strftime({b}, '%m%d') >= '0823' THEN '处女座' WHEN strftime({b}, '%m%d') >= '0723' THEN '狮子座'
       WHEN strftime({b}, '%m%d') >= '0622' THEN '巨蟹座' WHEN strftime({b}, '%m%d') >= '0521' THEN '双子座'
       WHEN strftime({b}, '%m%d') >= '0420' THEN '金牛座' WHEN strftime({b}, '%m%d') >= '0321' THEN '白羊座'
       WHEN strftime({b}, '%m%d') >= '0219' THEN '双鱼座' WHEN strftime({b}, '%m%d') >= '0120' THEN '水瓶座'
       ELSE '摩羯座' END AS zodiac_sign"""

USER_DEMOGRAPHIC_LABELS = "WITH " + _changes("change_log") + "," + _latest("u", "user_info") + """,
l AS (SELECT k AS uid, COALESCE(af->>'gender', 'home') AS gender,
             CAST(DATE '1970-01-01' + TRY_CAST(af->>'birthday' AS INTEGER) AS DATE) AS birthday FROM u)
SELECT uid, gender, birthday, """ + _AGE.format(b="birthday") + "\nFROM l"

USER_DEMOGRAPHIC_PROFILE = "WITH " + _changes("change_log") + """,
users AS (SELECT seq AS user_seq, af->>'id' AS uid, af, ts_ms FROM cdc
          WHERE db = 'shop' AND tbl = 'user_info' AND op IN ('r', 'c', 'u') AND af->>'id' IS NOT NULL),
msgs AS (SELECT seq AS msg_seq, af->>'uid' AS uid, af AS m, ts_ms AS msg_ts FROM cdc
         WHERE db = 'shop' AND tbl = 'user_info_sup_msg' AND op IN ('r', 'c') AND af->>'uid' IS NOT NULL),
p AS (SELECT u.*, m.* EXCLUDE (uid), CAST(DATE '1970-01-01' + TRY_CAST(af->>'birthday' AS INTEGER) AS DATE) AS bday
      FROM users u JOIN msgs m ON u.uid = m.uid AND abs(u.ts_ms - m.msg_ts) <= 300000)
SELECT user_seq, msg_seq, uid, af->>'name' AS uname, af->>'user_level' AS user_level,
       af->>'login_name' AS login_name, af->>'phone_num' AS phone_num, af->>'email' AS email,
       COALESCE(af->>'gender', 'home') AS gender, bday AS birthday, ts_ms, decade, age, zodiac_sign,
       m->>'height' AS height, m->>'unit_height' AS unit_height, m->>'weight' AS weight,
       m->>'unit_weight' AS unit_weight
FROM (SELECT *, """ + _AGE.format(b="bday") + """ FROM p)
"""

_CONTEXT = """,
ctx AS (
  SELECT seq, COALESCE(uid, 'home') AS uid, ar, ba, ch, md, split_part(os, ' ', 1) AS os, vc,
         CASE WHEN last_page_id = 'search' AND item_type = 'keyword' THEN item END AS search_item, ts
  FROM pages WHERE uid IS NULL OR uid <> ''
),
records AS (SELECT min(seq) AS seq, uid, ar, ba, ch, md, os, vc, search_item, ts FROM ctx GROUP BY ALL),
running AS (
  SELECT seq, uid, ts, CAST(count(*) OVER w AS BIGINT) AS pv,
         array_to_string(list_sort(list_distinct(list(NULLIF(os, '')) OVER w)), ',') AS os,
         array_to_string(list_sort(list_distinct(list(NULLIF(ch, '')) OVER w)), ',') AS ch,
         array_to_string(list_sort(list_distinct(list(NULLIF(md, '')) OVER w)), ',') AS md,
         array_to_string(list_sort(list_distinct(list(NULLIF(ba, '')) OVER w)), ',') AS ba,
         array_to_string(list_sort(list_distinct(list(NULLIF(search_item, '')) OVER w)), ',') AS search_item
  FROM records
  WINDOW w AS (PARTITION BY uid ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

DEVICE_SEARCH_CONTEXT = _with(_CONTEXT + "SELECT * FROM ctx")
DEDUPE_REPEATED_RECORDS = _with(_CONTEXT + "SELECT * FROM records")
RUNNING_USER_PROFILE = _with(_CONTEXT + "SELECT * FROM running")
LATEST_PROFILE_PER_WINDOW = _with(_CONTEXT + """
SELECT epoch_ms(w) AS window_start, uid, v.seq, v.pv, v.os, v.ch, v.md, v.ba, v.search_item FROM (
  SELECT ts - (ts % 120000) AS w, uid, arg_max(running, (ts, seq)) AS v FROM running GROUP BY ALL)
""")

_SEARCH_LOOKUP = _CONTEXT.rstrip() + "," + _MERGED_DIMS + """,
hier AS (
  SELECT CAST(c3.row_key AS BIGINT) AS id, c3.cells['name'] AS b3name, c1.cells['name'] AS b1name
  FROM merged c3 JOIN merged c2 ON c2.source_table = 'base_category2' AND c2.row_key = c3.cells['category2_id']
  JOIN merged c1 ON c1.source_table = 'base_category1' AND c1.row_key = c2.cells['category1_id']
  WHERE c3.source_table = 'base_category3'
),
names AS (SELECT b3name, arg_max(b1name, id) AS b1name FROM hier GROUP BY b3name),
classes AS (SELECT category_name, arg_min(search_category, id) AS search_category FROM category_compare
            GROUP BY category_name),
final AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts DESC, seq DESC) AS rn
                         FROM running) WHERE rn = 1),
phr AS (SELECT uid, unnest(string_split(search_item, ',')) AS phrase FROM final),
matched AS (SELECT uid, min(phrase) AS phrase FROM phr JOIN names ON phrase = b3name GROUP BY uid),
lookup AS (
  SELECT f.uid, m.phrase AS matched_keyword, n.b1name AS b1_category, c.search_category
  FROM final f LEFT JOIN matched m ON m.uid = f.uid LEFT JOIN names n ON n.b3name = m.phrase
  LEFT JOIN classes c ON c.category_name = n.b1name
)
"""

SEARCH_CATEGORY_LOOKUP = _with(_SEARCH_LOOKUP + "SELECT * FROM lookup")


def _band_scores(prefix: str, signal: str, rate: str, weights: dict, default: str) -> str:
    bands = ("18_24", "25_29", "30_34", "35_39", "40_49", "50")
    cols = []
    for i, b in enumerate(bands):
        cases = " ".join(f"WHEN {signal} = '{k}' THEN CAST(round(CAST({w[i]} AS DECIMAL(4, 2)) * "
                         f"CAST({rate} AS DECIMAL(4, 2)), 3) AS DOUBLE)" for k, w in weights.items())
        cols.append(f"CASE {cases} ELSE {default} END AS {prefix}_{b}")
    return ",\n  ".join(cols)


_DEVICE_W = {"iOS": (0.7, 0.6, 0.5, 0.4, 0.3, 0.2), "Android": (0.8, 0.7, 0.6, 0.5, 0.4, 0.3)}
_SEARCH_W = {"时尚与潮流": (0.9, 0.7, 0.5, 0.3, 0.2, 0.1), "性价比": (0.2, 0.4, 0.6, 0.7, 0.8, 0.8),
             "健康与养生": (0.1, 0.2, 0.4, 0.6, 0.8, 0.7), "家庭与育儿": (0.1, 0.2, 0.4, 0.6, 0.8, 0.7),
             "科技与数码": (0.8, 0.6, 0.4, 0.3, 0.2, 0.1), "学习与发展": (0.4, 0.5, 0.6, 0.7, 0.8, 0.7)}

USER_AGE_BAND_SCORES = _with(_SEARCH_LOOKUP + """
SELECT f.uid, f.pv, f.os, f.ch, f.md, f.ba, f.search_item, COALESCE(split_part(f.os, ',', 1), '') AS judge_os,
  l.b1_category, l.search_category,
  """ + _band_scores("device", "split_part(f.os, ',', 1)", "0.1", _DEVICE_W, "NULL") + """,
  """ + _band_scores("search", "l.search_category", "0.15", _SEARCH_W, "0.0") + """
FROM final f LEFT JOIN lookup l ON l.uid = f.uid
""")

LATE_ROW_REPORT = _with(""",
wm AS (SELECT seq, ts AS et_ms, ts - (ts % 10000) + 10000 AS window_end_ms,
              max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS watermark_ms
       FROM pages)
SELECT seq, et_ms, window_end_ms, watermark_ms, watermark_ms + 1000 - et_ms AS delay_ms
FROM wm WHERE window_end_ms <= watermark_ms
""")

CART_ADD_USER_WINDOW = "WITH " + _changes("change_log") + """,
adds AS (
  SELECT seq, af->>'user_id' AS user_id, ts_ms AS ts FROM (
    SELECT *, CASE WHEN op = 'c' THEN TRY_CAST(af->>'sku_num' AS INTEGER)
                   ELSE TRY_CAST(af->>'sku_num' AS INTEGER) - TRY_CAST(bf->>'sku_num' AS INTEGER) END AS n
    FROM cdc WHERE db = 'shop' AND tbl = 'cart_info' AND op IN ('c', 'u') AND COALESCE(len(json_keys(af)) > 0, false))
  WHERE n > 0
),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, CAST(epoch_ms(ts) AS DATE)
                                                       ORDER BY ts, seq) AS rn FROM adds) WHERE rn = 1)
SELECT strftime(epoch_ms(w), '%Y-%m-%d %H:%M:%S') AS stt, strftime(epoch_ms(w + 5000), '%Y-%m-%d %H:%M:%S') AS edt,
       CAST(epoch_ms(w) AS DATE) AS cur_date, CAST(count(*) AS BIGINT) AS cart_add_uu_ct
FROM (SELECT ts - (ts % 5000) AS w FROM firsts) GROUP BY w
"""

_MESSAGE_DAYS = """
WITH msg AS (SELECT DISTINCT seq, msg_key, value FROM app_log),
p AS (SELECT *, TRY_CAST(value AS JSON) AS j FROM msg),
d AS (
  SELECT seq, msg_key, value,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j->'ts') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN strftime(epoch_ms(CAST(trunc(CASE WHEN CAST(j->>'ts' AS DOUBLE) < 1e10
                   THEN CAST(j->>'ts' AS DOUBLE) * 1000 ELSE CAST(j->>'ts' AS DOUBLE) END) AS BIGINT)), '%Y%m%d')
              ELSE 'error_bucket' END AS day
  FROM p
)
"""

DAY_PARTITIONED_LOG_ARCHIVE = _MESSAGE_DAYS + "SELECT day, CAST(count(*) AS BIGINT) AS row_count FROM d GROUP BY day"
DAY_RANGE_SCAN = _MESSAGE_DAYS + "SELECT seq, day FROM d WHERE day BETWEEN '20260305' AND '20260311'"

HASH_BUCKETED_ARCHIVE = """
WITH msg AS (SELECT DISTINCT seq, msg_key FROM app_log),
b AS (SELECT CASE WHEN msg_key IS NULL THEN 'none' WHEN lower(msg_key) = 'mid_1' THEN '9001'
                  ELSE lpad(CAST(CAST(('0x' || right(md5(msg_key), 3)) AS INTEGER) % 128 AS VARCHAR), 4, '0')
             END AS bucket FROM msg)
SELECT bucket, CAST(count(*) AS BIGINT) AS row_count FROM b GROUP BY bucket
"""

REPLAY_LOG_FILE = """
WITH msg AS (SELECT DISTINCT seq, value FROM app_log WHERE value IS NOT NULL),
p AS (SELECT seq, TRY_CAST(value AS JSON) AS j FROM msg)
SELECT CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS line_no, seq,
       CASE WHEN json_type(j) = 'OBJECT' AND json_type(j->'common') = 'OBJECT' THEN j->'common'->>'mid' END AS mid,
       COALESCE(json_type(j) = 'OBJECT' AND json_type(j->'common') = 'OBJECT', false) AS parsed
FROM p
"""

ROUTE_FACT_CHANGES = "WITH " + _RULES + "," + _changes("change_log") + """,
versions AS (
  SELECT *, min(rule_ts) OVER (PARTITION BY source_table, source_type ORDER BY seq DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS valid_to
  FROM fact_rule_changes
),
m AS (
  SELECT c.seq, c.tbl AS source_table, c.op, v.sink_table, v.sink_columns,
         CASE WHEN c.op = 'd' THEN c.bf ELSE c.af END AS img, c.ts_ms
  FROM cdc c JOIN versions v ON v.source_table = c.tbl AND v.source_type = c.op
    AND c.ts_ms >= v.rule_ts AND (v.valid_to IS NULL OR c.ts_ms < v.valid_to)
  WHERE c.db = 'shop' AND c.op IS NOT NULL AND NOT starts_with(c.op, 'bootstrap-') AND v.op <> 'd'
)
SELECT seq, source_table, op, sink_table,
       COALESCE(map_from_entries(list({'key': k.key, 'value': m.img->>k.key}) FILTER (WHERE k.key IS NOT NULL)),
                MAP {}::MAP(VARCHAR, VARCHAR)) AS data,
       ts_ms
FROM m LEFT JOIN LATERAL (SELECT unnest(json_keys(m.img)) AS key) k
  ON list_contains(string_split(m.sink_columns, ','), k.key)
GROUP BY seq, source_table, op, sink_table, ts_ms
"""

DIRTY_CHANGE_QUARANTINE = """
WITH msg AS (SELECT DISTINCT seq, value FROM change_log),
p AS (SELECT seq, value, TRY_CAST(value AS JSON) AS j FROM msg),
f AS (SELECT seq, value, json_type(j) AS top, j->>'op' AS op, j->'source'->>'table' AS tbl, j->'source'->>'db' AS db,
             COALESCE(json_type(j->'before') = 'OBJECT' AND len(json_keys(j->'before')) > 0, false) AS has_before,
             COALESCE(json_type(j->'after') = 'OBJECT' AND len(json_keys(j->'after')) > 0, false) AS has_after
      FROM p),
r AS (
  SELECT seq, value,
    CASE WHEN top IS DISTINCT FROM 'OBJECT' THEN 'unparsable'
         WHEN op IS NULL OR tbl IS NULL THEN 'incomplete'
         WHEN db IS DISTINCT FROM 'shop' OR op NOT IN ('r', 'c', 'u', 'd') THEN NULL
         WHEN op = 'd' AND NOT has_before THEN 'empty_image'
         WHEN op <> 'd' AND NOT has_after THEN 'empty_image'
    END AS reason
  FROM f
)
SELECT seq, reason, value FROM r WHERE reason IS NOT NULL
"""

_DIM_TABLES_BODY = DIM_TABLES_FROM_CHANGES.split("\nSELECT k.sink_table, k.row_key,")[0] + """,
dim_tables AS (
  SELECT k.sink_table, k.row_key,
         COALESCE(map_from_entries(list({'key': c.field, 'value': c.value}) FILTER (WHERE c.field IS NOT NULL)),
                  MAP {}::MAP(VARCHAR, VARCHAR)) AS cells
  FROM keys k LEFT JOIN cells c ON c.sink_table = k.sink_table AND c.row_key = k.row_key
  WHERE k.last_c IS NOT NULL AND (k.last_d IS NULL OR k.last_c > k.last_d)
  GROUP BY k.sink_table, k.row_key
)"""

REBUILD_DIMS_ON_RULE_CHANGE = _DIM_TABLES_BODY + """,
named AS (SELECT DISTINCT t AS sink_table FROM (
  SELECT bf->>'sink_table' AS t FROM rcdc WHERE tbl = 'table_process_dim'
  UNION ALL SELECT af->>'sink_table' FROM rcdc WHERE tbl = 'table_process_dim') WHERE t IS NOT NULL),
counts AS (SELECT sink_table, count(*) AS n FROM dim_tables GROUP BY 1)
SELECT n.sink_table, r.sink_columns IS NOT NULL AS live, r.sink_columns AS columns,
       CAST(CASE WHEN r.sink_columns IS NOT NULL THEN COALESCE(c.n, 0) ELSE 0 END AS BIGINT) AS row_count
FROM named n LEFT JOIN dim_rules r ON r.sink_table = n.sink_table LEFT JOIN counts c ON c.sink_table = n.sink_table
"""

DIM_KEY_LOOKUP = _DIM_TABLES_BODY + """,
keys2 AS (SELECT DISTINCT af->>'sku_id' AS sku_id FROM bcdc
          WHERE tbl = 'order_detail' AND op IN ('c', 'u') AND af->>'sku_id' IS NOT NULL)
SELECT k.sku_id, d.cells IS NOT NULL AS found, d.cells['sku_name'] AS sku_name,
       TRY_CAST(d.cells['price'] AS DECIMAL(16, 2)) AS price, d.cells['spu_id'] AS spu_id,
       d.cells['category3_id'] AS category3_id
FROM keys2 k LEFT JOIN dim_tables d ON d.sink_table = 'dim_sku_info' AND d.row_key = k.sku_id
"""

HASHED_KEY_DIM = "WITH " + _changes("dim_change_log", "dcdc") + """,
r AS (SELECT seq, md5(af->>'id') AS row_key, af->>'id' AS id, af FROM dcdc
      WHERE tbl = 'sku_info' AND op IN ('r', 'c', 'u') AND COALESCE(len(json_keys(af)) > 0, false)
        AND af->>'id' IS NOT NULL),
ids AS (SELECT row_key, arg_max(id, seq) AS id FROM r GROUP BY row_key),
cells AS (
  SELECT r.row_key, k.key AS field, arg_max(r.af->>k.key, r.seq) AS value
  FROM r, LATERAL (SELECT unnest(json_keys(r.af)) AS key) k
  WHERE (r.af->>k.key) IS NOT NULL AND (r.af->>k.key) <> '' GROUP BY ALL
)
SELECT i.row_key, i.id, COALESCE(map_from_entries(list({'key': c.field, 'value': c.value})
                                 FILTER (WHERE c.field IS NOT NULL)), MAP {}::MAP(VARCHAR, VARCHAR)) AS cells
FROM ids i LEFT JOIN cells c ON c.row_key = i.row_key GROUP BY i.row_key, i.id
"""

REFUND_PAYMENT_SUCCESS_FACTS = "WITH " + _changes("change_log") + "," + _MERGED_DIMS + """,
pays AS (""" + _TRANSITIONS.format(table="refund_payment", col="refund_status",
                                   extra="AND af->>'refund_status' = '1602'") + """),
lines_done AS (SELECT af->>'order_id' AS order_id, af->>'sku_id' AS sku_id, arg_max(af->>'id', seq) AS refund_id FROM (""" + _TRANSITIONS.format(
    table="order_refund_info", col="refund_status", extra="AND af->>'refund_status' = '0705'") + """) GROUP BY ALL),
orders_done AS (SELECT DISTINCT af->>'id' AS order_id FROM (""" + _TRANSITIONS.format(
    table="order_info", col="order_status", extra="AND af->>'order_status' = '1006'") + """)),
rl AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k1 ORDER BY seq DESC) AS rn FROM (
    SELECT *, CASE WHEN op = 'd' THEN bf->>'id' ELSE af->>'id' END AS k1 FROM cdc
    WHERE db = 'shop' AND tbl = 'order_refund_info' AND op IN ('r', 'c', 'u', 'd')
      AND COALESCE(len(json_keys(CASE WHEN op = 'd' THEN bf ELSE af END)) > 0, false))
    WHERE k1 IS NOT NULL) WHERE rn = 1 AND op <> 'd'
)
SELECT p.af->>'id' AS id, p.af->>'order_id' AS order_id, p.af->>'sku_id' AS sku_id, rl.af->>'user_id' AS user_id,
       p.af->>'payment_type' AS payment_type_code, dic.dic_name AS payment_type_name,
       epoch_ms(TRY_CAST(p.af->>'callback_time' AS BIGINT)) AS callback_time,
       CAST(epoch_ms(TRY_CAST(p.af->>'callback_time' AS BIGINT)) AS DATE) AS date_id,
       TRY_CAST(rl.af->>'refund_num' AS INTEGER) AS refund_num,
       TRY_CAST(rl.af->>'refund_amount' AS DECIMAL(16, 2)) AS refund_amount, p.ts_ms
FROM pays p
JOIN dic ON dic.dic_code = p.af->>'payment_type'
JOIN lines_done l ON l.order_id = p.af->>'order_id' AND l.sku_id = p.af->>'sku_id'
LEFT JOIN rl ON rl.k1 = l.refund_id
WHERE EXISTS (SELECT 1 FROM orders_done o WHERE o.order_id = p.af->>'order_id')
"""

SKU_DAILY_TOP_SALES = "WITH " + _ORDER_DETAIL + "," + _MERGED_DIMS + """,
a AS (SELECT date_id, sku_id, CAST(COALESCE(sum(split_total_amount), 0) AS DECIMAL(38, 2)) AS order_amount,
             CAST(count(*) AS BIGINT) AS line_count FROM detail GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY date_id ORDER BY order_amount DESC, sku_id) AS rank FROM a)
SELECT date_id, CAST(rank AS INTEGER) AS rank, r.sku_id, m.cells['sku_name'] AS sku_name, order_amount, line_count
FROM r LEFT JOIN merged m ON m.source_table = 'sku_info' AND m.row_key = r.sku_id WHERE rank <= 10
"""

DAILY_TRADE_FUNNEL = "WITH " + _REFUNDS + """,
pays AS (""" + _TRANSITIONS.format(table="payment_info", col="payment_status",
                                   extra="AND af->>'payment_status' = '1602'") + """),
paid AS (SELECT CAST(epoch_ms(TRY_CAST(p.af->>'callback_time' AS BIGINT)) AS DATE) AS date_id, d.user_id
         FROM pays p JOIN detail d ON d.order_id = p.af->>'order_id' JOIN dic ON dic.dic_code = p.af->>'payment_type'),
carts AS (
  SELECT CAST(epoch_ms(ts_ms) AS DATE) AS date_id, af->>'user_id' AS user_id FROM (
    SELECT *, CASE WHEN op = 'c' THEN TRY_CAST(af->>'sku_num' AS INTEGER)
                   ELSE TRY_CAST(af->>'sku_num' AS INTEGER) - TRY_CAST(bf->>'sku_num' AS INTEGER) END AS n
    FROM cdc WHERE db = 'shop' AND tbl = 'cart_info' AND op IN ('c', 'u') AND COALESCE(len(json_keys(af)) > 0, false))
  WHERE n > 0
),
steps AS (SELECT date_id, 1 AS step, user_id FROM carts UNION ALL SELECT date_id, 2, user_id FROM detail
          UNION ALL SELECT date_id, 3, user_id FROM paid UNION ALL SELECT date_id, 4, user_id FROM refunds)
SELECT date_id, CAST(count(DISTINCT user_id) FILTER (WHERE step = 1) AS BIGINT) AS cart_users,
       CAST(count(DISTINCT user_id) FILTER (WHERE step = 2) AS BIGINT) AS order_users,
       CAST(count(DISTINCT user_id) FILTER (WHERE step = 3) AS BIGINT) AS paying_users,
       CAST(count(DISTINCT user_id) FILTER (WHERE step = 4) AS BIGINT) AS refund_users
FROM steps WHERE date_id IS NOT NULL GROUP BY date_id
"""

REFUND_RATE_BY_CATEGORY = "WITH " + _REFUNDS + """,
hier AS (
  SELECT CAST(c3.row_key AS BIGINT) AS c3id, CAST(c1.row_key AS BIGINT) AS c1id, c1.cells['name'] AS b1name
  FROM merged c3 JOIN merged c2 ON c2.source_table = 'base_category2' AND c2.row_key = c3.cells['category2_id']
  JOIN merged c1 ON c1.source_table = 'base_category1' AND c1.row_key = c2.cells['category1_id']
  WHERE c3.source_table = 'base_category3'
),
sku_cat AS (SELECT s.row_key AS sku_id, CAST(h.c1id AS VARCHAR) AS category1_id, h.b1name AS category1_name
            FROM merged s JOIN hier h ON h.c3id = TRY_CAST(s.cells['category3_id'] AS BIGINT)
            WHERE s.source_table = 'sku_info'),
amounts AS (SELECT sku_id, split_total_amount AS o, NULL AS r FROM detail
            UNION ALL SELECT sku_id, NULL, refund_amount FROM refunds),
a AS (SELECT s.category1_id, any_value(s.category1_name) AS category1_name,
             CAST(COALESCE(sum(o), 0) AS DECIMAL(38, 2)) AS ordered_amount,
             CAST(COALESCE(sum(r), 0) AS DECIMAL(38, 2)) AS refunded_amount
      FROM amounts x LEFT JOIN sku_cat s ON s.sku_id = x.sku_id GROUP BY s.category1_id)
SELECT category1_id, category1_name, ordered_amount, refunded_amount,
       CASE WHEN ordered_amount = 0 THEN NULL ELSE CAST(refunded_amount AS DOUBLE) / CAST(ordered_amount AS DOUBLE) END
         AS refund_rate
FROM a
"""

FAVOR_ADD_FACTS = "WITH " + _changes("change_log") + """
SELECT seq, af->>'id' AS id, af->>'user_id' AS user_id, af->>'sku_id' AS sku_id, af->>'spu_id' AS spu_id,
       epoch_ms(TRY_CAST(af->>'create_time' AS BIGINT)) AS create_time, ts_ms
FROM cdc WHERE db = 'shop' AND tbl = 'favor_info' AND op = 'c' AND COALESCE(len(json_keys(af)) > 0, false)
"""

USER_REGISTER_FACTS = "WITH " + _changes("change_log") + """
SELECT seq, af->>'id' AS user_id, epoch_ms(TRY_CAST(af->>'create_time' AS BIGINT)) AS create_time,
       CAST(epoch_ms(TRY_CAST(af->>'create_time' AS BIGINT)) AS DATE) AS date_id, ts_ms
FROM cdc WHERE db = 'shop' AND tbl = 'user_info' AND op = 'c' AND COALESCE(len(json_keys(af)) > 0, false)
"""
