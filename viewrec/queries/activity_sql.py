"""DuckDB reference SQL for the activity queries."""

from viewrec.queries.fragments_sql import (
    CORRECTED_CATALOG_CTES,
    DATED_LOG_CTES,
    WATCHED_PAIRS_CTE,
    IS_WATCHED,
    WEEK_START,
    build_log_ctes,
    build_query,
)

WEEKLY_CUT_GROWTH = build_query(
    DATED_LOG_CTES,
    f"""SELECT run_week, count(*) FILTER (is_watch) AS watch_rows, count(*) FILTER (NOT is_watch) AS click_rows,
       count(DISTINCT subsr_id) AS subscribers, count(DISTINCT program_id) AS programs,
       count(DISTINCT (subsr_id, program_id)) AS pairs,
       count(DISTINCT (subsr_id, program_id)) FILTER ({IS_WATCHED}) AS watched_pairs,
       watched_pairs / (subscribers * programs) AS density
FROM (SELECT DISTINCT week AS run_week FROM activity) JOIN activity ON week <= run_week GROUP BY 1""",
)

RATING_CHANGES = build_query(
    build_log_ctes("week <= 41"),
    """earlier AS (
    SELECT subsr_id, program_id, true AS existed, max(rating) AS old_rating
    FROM activity WHERE week <= 40 GROUP BY 1, 2)""",
    """SELECT subsr_id, program_id,
       CASE WHEN existed IS NULL THEN 'added' WHEN old_rating IS NULL THEN 'first_rated' ELSE 'raised' END AS change,
       old_rating, rating AS new_rating
FROM pairs LEFT JOIN earlier USING (subsr_id, program_id)
WHERE existed IS NULL OR rating IS DISTINCT FROM old_rating""",
)

MODEL_STALENESS_BY_WEEK = build_query(
    DATED_LOG_CTES,
    f"""SELECT {WEEK_START} AS week_start, count(DISTINCT subsr_id) AS subscribers,
       count(DISTINCT program_id) AS programs, count(DISTINCT (subsr_id, program_id)) AS pairs,
       count(DISTINCT subsr_id) FILTER (u.bias IS NULL) AS unknown_subscribers,
       count(DISTINCT program_id) FILTER (p.bias IS NULL) AS unknown_programs,
       count(DISTINCT (subsr_id, program_id)) FILTER (u.bias IS NULL OR p.bias IS NULL) AS unknown_pairs
FROM activity LEFT JOIN user_factors u USING (subsr_id) LEFT JOIN program_factors p USING (program_id) GROUP BY 1""",
)

CLICK_TO_WATCH_CONVERSION = build_query(
    DATED_LOG_CTES,
    """delays AS (
    SELECT program_id, (
        SELECT min(epoch_us(v.log_dt) - epoch_us(c.log_dt)) / 1e6 FROM activity v
        WHERE v.rating > 0 AND v.subsr_id = c.subsr_id AND v.program_id = c.program_id
          AND v.log_dt BETWEEN c.log_dt AND c.log_dt + INTERVAL 24 HOURS) AS delay
    FROM activity c WHERE NOT is_watch)""",
    """SELECT program_id, count(*) AS click_rows, count(delay) AS converted,
       converted / click_rows AS conversion_rate, avg(delay) AS mean_delay
FROM delays GROUP BY 1""",
)

GENRE_AFFINITY = build_query(
    build_log_ctes(),
    WATCHED_PAIRS_CTE,
    CORRECTED_CATALOG_CTES,
    """named AS (
    SELECT DISTINCT program_id, trim(unnest(string_split(program_genre, ',')), ' ') AS genre FROM corrected)""",
    "genres AS (SELECT *, count(*) OVER (PARTITION BY program_id) AS n FROM named WHERE genre <> '')",
    """SELECT subsr_id, genre, count(*) AS programs, sum(rating / n) AS weight,
       weight / sum(weight) OVER (PARTITION BY subsr_id) AS share
FROM links JOIN genres USING (program_id) GROUP BY 1, 2""",
)
