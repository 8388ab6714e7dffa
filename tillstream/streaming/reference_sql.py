"""Reference SQL (DuckDB) for the streaming queries: rows in seq (arrival) order."""

from tillstream.plans import reference_sql as R

TRAFFIC_CHANNEL_WINDOW_STREAM = "WITH " + R.LOG_ROWS.replace(
    "row_number() OVER (PARTITION BY mid ORDER BY ts, seq)", "row_number() OVER (PARTITION BY mid ORDER BY seq)") + """,
flagged AS (
  SELECT *, ts - (ts % 10000) AS w,
         max(CAST(epoch_ms(ts) AS DATE)) OVER (PARTITION BY mid ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_day,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
  FROM pages
),
kept AS (SELECT *, prev_day IS NULL OR CAST(epoch_ms(ts) AS DATE) > prev_day AS is_uv FROM flagged
         WHERE NOT COALESCE(w + 10000 <= wm, false))
SELECT strftime(epoch_ms(w), '%Y-%m-%d %H:%M:%S') AS stt, strftime(epoch_ms(w + 10000), '%Y-%m-%d %H:%M:%S') AS edt,
       CAST(epoch_ms(w) AS DATE) AS cur_date, vc, ch, ar, is_new,
       CAST(count_if(is_uv) AS BIGINT) AS uv_ct,
       CAST(count_if(last_page_id IS NULL OR last_page_id = '') AS BIGINT) AS sv_ct,
       CAST(count(*) AS BIGINT) AS pv_ct, CAST(COALESCE(sum(during_time), 0) AS BIGINT) AS dur_sum
FROM kept GROUP BY w, vc, ch, ar, is_new
"""

CART_ADD_USER_WINDOW_STREAM = R.CART_ADD_USER_WINDOW.split("firsts AS")[0] + """
flagged AS (
  SELECT *, ts - (ts % 5000) AS w,
         max(CAST(epoch_ms(ts) AS DATE)) OVER (PARTITION BY user_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_day,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM adds
),
kept AS (SELECT * FROM flagged WHERE (prev_day IS NULL OR CAST(epoch_ms(ts) AS DATE) > prev_day)
         AND NOT COALESCE(w + 5000 <= wm, false))
SELECT strftime(epoch_ms(w), '%Y-%m-%d %H:%M:%S') AS stt, strftime(epoch_ms(w + 5000), '%Y-%m-%d %H:%M:%S') AS edt,
       CAST(epoch_ms(w) AS DATE) AS cur_date, CAST(count(*) AS BIGINT) AS cart_add_uu_ct
FROM kept GROUP BY w
"""

ORDER_DETAIL_FACTS_STREAM = R.ORDER_DETAIL_FACTS

TRAFFIC_LOG_SPLIT_STREAM = "WITH " + R.LOG_ROWS.replace(
    "row_number() OVER (PARTITION BY mid ORDER BY ts, seq)", "row_number() OVER (PARTITION BY mid ORDER BY seq)") + """
SELECT 'dirty' AS output, seq, 0 AS position, NULL::VARCHAR AS mid, NULL::VARCHAR AS is_new, NULL::VARCHAR AS page_id, NULL::VARCHAR AS item,
       NULL::BIGINT AS ts, value FROM msg WHERE seq NOT IN (SELECT seq FROM logs)
UNION ALL SELECT 'err', seq, 0, mid, is_new, page_id, NULL, ts, NULL FROM repaired WHERE has_err
UNION ALL SELECT 'start', seq, 0, mid, is_new, page_id, NULL, ts, NULL FROM repaired WHERE has_start
UNION ALL SELECT 'page', seq, 0, mid, is_new, page_id, item, ts, NULL FROM pages
UNION ALL SELECT 'display', seq, CAST(i - 1 AS INTEGER), mid, is_new, page_id, j->'displays'->(i - 1)->>'item', ts, NULL
FROM repaired, range(1, CAST(COALESCE(json_array_length(j->'displays'), 0) AS BIGINT) + 1) AS r(i) WHERE NOT has_start AND json_type(j->'displays') = 'ARRAY'
UNION ALL SELECT 'action', seq, CAST(i - 1 AS INTEGER), mid, is_new, page_id, j->'actions'->(i - 1)->>'item', NULL, NULL
FROM repaired, range(1, CAST(COALESCE(json_array_length(j->'actions'), 0) AS BIGINT) + 1) AS r(i) WHERE NOT has_start AND json_type(j->'actions') = 'ARRAY'
"""

# Scores at each user's last record of every two minutes of arrival, from all the user's records up to it.
USER_AGE_BAND_SCORES_STREAM = "WITH " + R.LOG_ROWS + R._SEARCH_LOOKUP.split("final AS")[0] + """
ends AS (
  SELECT epoch_ms(arrival) - epoch_ms(arrival) % 120000 AS w, uid, max(seq) AS seq
  FROM records JOIN (SELECT DISTINCT seq, arrival FROM app_log) USING (seq) GROUP BY ALL
),
final AS (
  SELECT e.w, e.uid, e.seq, CAST(count(*) AS BIGINT) AS pv, COALESCE(split_part(array_to_string(list_sort(list_distinct(list(NULLIF(r.os, '')))), ','), ',', 1), '') AS judge_os,
         array_to_string(list_distinct(list(NULLIF(r.search_item, ''))), ',') AS search_item
  FROM ends e JOIN records r ON r.uid = e.uid AND r.seq <= e.seq GROUP BY e.w, e.uid, e.seq
),
matched AS (
  SELECT w, uid, min(phrase) AS phrase FROM (SELECT w, uid, unnest(string_split(search_item, ',')) AS phrase FROM final) JOIN names ON phrase = b3name GROUP BY w, uid
)
SELECT epoch_ms(f.w) AS window_start, f.uid, f.seq, f.pv, f.judge_os, n.b1name AS b1_category, c.search_category,
  """ + R._band_scores("device", "f.judge_os", "0.1", R._DEVICE_W, "NULL") + """,
  """ + R._band_scores("search", "c.search_category", "0.15", R._SEARCH_W, "0.0") + """
FROM final f LEFT JOIN matched m ON m.w = f.w AND m.uid = f.uid LEFT JOIN names n ON n.b3name = m.phrase LEFT JOIN classes c ON c.category_name = n.b1name
"""
