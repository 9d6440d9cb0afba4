"""DuckDB SQL equivalents of the storage queries."""

from viewrec.queries.fragments_sql import (
    WATCHED_PAIRS_CTE,
    WEEK,
    build_log_ctes,
    build_query,
)

EXTRACTED_WEEKS = (
    f"SELECT {WEEK} AS run_week, * FROM vods_sumut WHERE run_week IN (31, 32, 33)"
)

EXPORTED_WATCH_ROWS = """
SELECT * REPLACE (nullif(program_name, '') AS program_name, nullif(episode_num, '') AS episode_num)
FROM vods_sumut WHERE e_bool = 0"""

_PARSED_LINE_CTES = r"""fields AS (
    SELECT line_id, [nullif(nullif(x, ''), 'None') FOR x IN string_split(line_text, ',')] AS f FROM watch_lines),
parsed AS (
    SELECT line_id, f,
        [if(regexp_full_match(x, '[0-9]{1,18}(\.0)?'), try_cast(split_part(x, '.', 1) AS BIGINT), NULL)
            FOR x IN f[1:2]] AS ids,
        if(regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND f[5] >= '0001',
           try_strptime(f[5], '%Y-%m-%d %H:%M:%S'), NULL) AS log_dt,
        [if(regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?'), try_cast(x AS DOUBLE), NULL) FOR x IN f[6:7]] AS seconds,
        [if(regexp_full_match(x, '[0-9]{1,9}'), try_cast(x AS INTEGER), NULL) FOR x IN f[8:10]] AS counts
    FROM fields)"""

TYPED_WATCH_LINES = build_query(
    _PARSED_LINE_CTES,
    """judged AS (
    SELECT line_id, CASE
        WHEN len(f) <> 10 THEN 'field_count'
        WHEN list_count(ids) < list_count(f[1:2]) THEN 'bad_id'
        WHEN f[5] IS NOT NULL AND log_dt IS NULL THEN 'bad_time'
        WHEN list_count(seconds) + list_count(counts) < list_count(f[6:10]) THEN 'bad_number'
        WHEN list_count(ids) < 2 THEN 'missing_id'
        ELSE 'ok' END AS status
    FROM parsed)""",
    """SELECT j.line_id, status, ids[1] AS subsr_id, ids[2] AS program_id, f[3] AS program_name, f[4] AS episode_num,
       log_dt, seconds[1] AS use_tms, seconds[2] AS disp_rtm_sec,
       counts[1] AS count_watch, counts[2] AS month, counts[3] AS e_bool
FROM judged j LEFT JOIN parsed p ON p.line_id = if(status = 'ok', j.line_id, NULL)""",
)

MERGED_WATCH_LOG = build_query(
    _PARSED_LINE_CTES,
    """winners AS (
    SELECT ids[1] AS subsr_id, ids[2] AS program_id, log_dt, arg_max(seconds[1], line_id) AS use_tms,
           max(line_id) AS line_id
    FROM parsed
    WHERE len(f) = 10 AND list_count(ids) = 2 AND log_dt IS NOT NULL AND seconds[1] IS NOT NULL AND f[6] NOT LIKE '-%'
    GROUP BY 1, 2, 3)""",
    """SELECT subsr_id, program_id, log_dt, coalesce(w.use_tms, v.use_tms) AS use_tms, line_id
FROM vods_sumut v FULL JOIN winners w USING (subsr_id, program_id, log_dt)""",
)

PAIR_TOTALS = build_query(
    build_log_ctes("week <= 42"),
    """SELECT subsr_id, program_id, max(rating) AS rating, count(rating) AS watch_cnt,
       count(program_name) FILTER (NOT is_watch) AS click_cnt, max(log_dt) FILTER (NOT is_watch) AS last_click
FROM activity GROUP BY 1, 2""",
)


def _build_bundle_side_select(
    side: str, id_col: str, factors_table: str, dimension_source: str
) -> str:
    return f"""SELECT '{side}' AS side, {id_col} AS id, 41 AS run_week, bias, factors,
       (SELECT count(*) FROM links WHERE links.{id_col} = f.{id_col}) AS seen_pairs,
       coalesce({id_col} IN (SELECT {id_col} FROM {dimension_source}), false) AS listed
FROM {factors_table} f"""


BUNDLE_INVENTORY = build_query(
    build_log_ctes("week <= 41"),
    WATCHED_PAIRS_CTE,
    _build_bundle_side_select("subscriber", "subsr_id", "user_factors", "userinfo")
    + "\nUNION ALL\n"
    + _build_bundle_side_select(
        "program", "program_id", "program_factors", "vodinfo WHERE e_bool = 0"
    ),
)
