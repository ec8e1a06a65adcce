"""Independent DuckDB reference queries that define the expected output of the web traffic jobs."""

from ledgerloom.people.sql import WELL_FORMED_PERSONS
from ledgerloom.streaming.sql import build_session_sql, build_window_sql
from ledgerloom.web.access_log import FIELDS, LINE_PATTERN

ACCESS_LOG_PARSE = f"""
    SELECT line_no, g IS NOT NULL AS matched, g.ip, g.user_name,
           timezone('UTC', try_strptime(g.time, '%d/%b/%Y:%H:%M:%S %z')) AS requested_at,
           g.request, g.status::INT AS status,
           CASE WHEN regexp_full_match(g.bytes, '[0-9]{{1,12}}') THEN g.bytes::BIGINT END AS bytes,
           g.referer, g.agent
    FROM (SELECT line_no, CASE WHEN regexp_full_match(line, '{LINE_PATTERN}')
                               THEN regexp_extract(line, '^{LINE_PATTERN}', {FIELDS}) END AS g
          FROM access_log)"""

ACCESS_LOG_ROLLUP = f"""
    SELECT if(known, ip, NULL) AS ip, if(known, user_name, NULL) AS user_name,
           if(known, request, NULL) AS request, count(*) AS hits,
           coalesce(sum(bytes), 0)::BIGINT AS total_bytes
    FROM (SELECT *, matched AND user_name <> '"-"' AS known FROM ({ACCESS_LOG_PARSE}))
    GROUP BY 1, 2, 3"""

PAGE_VIEW_PARSE = """
    SELECT viewed_at, f IS NOT NULL AS well_formed, f[1] AS url, f[2]::INT AS status,
           f[3]::INT AS zip_code, f[4]::BIGINT AS user_id,
           url || chr(9) || status || chr(9) || zip_code || chr(9) || user_id AS clean_line
    FROM (SELECT viewed_at, CASE WHEN regexp_full_match(p[2], '[0-9]{1,9}')
                                  AND regexp_full_match(p[3], '[0-9]{1,9}')
                                  AND regexp_full_match(p[4], '[0-9]{1,18}') THEN p END AS f
          FROM (SELECT viewed_at, string_split(line, chr(9)) AS p FROM page_views))"""

_VIEWS = f"SELECT * EXCLUDE (clean_line) FROM ({PAGE_VIEW_PARSE}) WHERE well_formed"


def _window_aggregate_sql(duration: int, slide: int, columns: str) -> str:
    return f"""
        SELECT window_start, window_end, {columns}
        FROM ({build_window_sql(_VIEWS, "viewed_at", duration, slide)}) GROUP BY ALL"""


PAGE_VIEW_COUNTS = _window_aggregate_sql(1, 1, "url, count(*) AS views")

PAGE_VIEW_SLIDING_COUNTS = _window_aggregate_sql(10, 2, "url, count(*) AS views")

_VIEWS_AND_ERRORS = "count(*) AS views, count(*) FILTER (status <> 200) AS errors"

PAGE_VIEW_ERROR_RATE = f"""
    SELECT *, errors / views AS error_rate, errors * 100 > views * 5 AS flagged
    FROM ({_window_aggregate_sql(30, 2, f"zip_code, {_VIEWS_AND_ERRORS}")})"""

PAGE_VIEW_ACTIVE_USERS = _window_aggregate_sql(
    15, 2, "count(DISTINCT user_id) AS active_users"
)

PAGE_VIEW_SESSIONS = build_session_sql(
    _VIEWS, "user_id", "viewed_at", _VIEWS_AND_ERRORS
)

PAGE_VIEW_KNOWN_USERS = f"""
    SELECT viewed_at, user_id, url, name
    FROM ({_VIEWS})
    JOIN (SELECT DISTINCT ON (id) id, name FROM ({WELL_FORMED_PERSONS}) ORDER BY id, line_no DESC)
      ON id = user_id"""
