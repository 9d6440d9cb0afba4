"""DuckDB reference SQL for the recommendation queries."""

from viewrec.queries.fragments_sql import (
    FIRST_CUTOFF_CTES,
    WATCHED_PAIRS_CTE,
    IS_RATED,
    SCORE,
    SERVED_SUBSCRIBERS_CTE,
    VALID_CATALOG_CTE,
    IS_WATCHED,
    build_bias_ctes,
    build_log_ctes,
    build_recommendation_ctes,
    build_query,
)

_ENTRIES_SELECT = "SELECT subsr_id, rank, program_id, pred_rating FROM lists"
_LISTED_SUBSCRIBERS = (
    "(SELECT DISTINCT subsr_id FROM userinfo WHERE subsr_id IS NOT NULL)"
)
_VIEWER_COUNTS_CTE = (
    "chart AS (SELECT program_id, count(*) AS viewers FROM links GROUP BY 1)"
)

LOGGED_PAIR_SCORES = build_query(
    build_log_ctes(),
    f"""SELECT subsr_id, program_id, {SCORE} AS score, least(greatest(score, 0), 1) AS clipped_score,
       u.bias IS NOT NULL AS known_subscriber, p.bias IS NOT NULL AS known_program
FROM pairs LEFT JOIN user_factors u USING (subsr_id) LEFT JOIN program_factors p USING (program_id)""",
)

SINGLE_LIST = build_query(
    build_log_ctes(),
    build_recommendation_ctes(audience="(SELECT 0::BIGINT AS subsr_id)"),
    _ENTRIES_SELECT,
)

ALL_LISTS = build_query(build_log_ctes(), build_recommendation_ctes(), _ENTRIES_SELECT)

WIDE_LISTS = build_query(
    FIRST_CUTOFF_CTES,
    SERVED_SUBSCRIBERS_CTE,
    build_recommendation_ctes(audience="served"),
    "SELECT subsr_id, "
    + ", ".join(
        f"max(program_id) FILTER (rank = {index + 1}) AS vod_{index}"
        for index in range(10)
    )
    + " FROM served LEFT JOIN lists USING (subsr_id) GROUP BY 1",
)

LIST_CHANGES = build_query(
    build_log_ctes("week <= 41"),
    "earlier AS (SELECT * FROM activity WHERE week <= 40)",
    build_recommendation_ctes(
        "earlier", f"earlier WHERE {IS_WATCHED}", "earlier", name="old_lists"
    ),
    build_recommendation_ctes(name="new_lists"),
    """SELECT subsr_id, program_id,
       CASE WHEN a.rank IS NULL THEN 'added' WHEN b.rank IS NULL THEN 'dropped' ELSE 'moved' END AS change,
       a.rank AS old_rank, b.rank AS new_rank
FROM old_lists a FULL JOIN new_lists b USING (subsr_id, program_id)
WHERE a.rank IS DISTINCT FROM b.rank""",
)

DOCUMENT_ENTRIES = build_query(
    build_log_ctes(),
    build_recommendation_ctes(seen=f"pairs WHERE {IS_RATED}"),
    "SELECT subsr_id, rank - 1 AS list_index, program_id, pred_rating FROM lists",
)

TITLED_LISTS = build_query(
    build_log_ctes(),
    WATCHED_PAIRS_CTE,
    _VIEWER_COUNTS_CTE,
    VALID_CATALOG_CTE,
    "titles AS (SELECT program_id, min(program_name) AS program_name FROM catalog GROUP BY 1)",
    f"""lists AS (
    SELECT subsr_id, program_id, if(u.bias IS NULL, 'popular', 'model') AS source,
           if(u.bias IS NULL, coalesce(viewers, 0), {SCORE}) AS score,
           row_number() OVER (PARTITION BY subsr_id ORDER BY score DESC, program_id)::INTEGER AS rank
    FROM (SELECT subsr_id, program_id FROM {_LISTED_SUBSCRIBERS}, titles) ANTI JOIN links USING (subsr_id, program_id)
    LEFT JOIN user_factors u USING (subsr_id) LEFT JOIN program_factors p USING (program_id)
    LEFT JOIN chart USING (program_id)
    QUALIFY rank <= 10)""",
    "SELECT subsr_id, rank, program_id, program_name, source, score FROM lists JOIN titles USING (program_id)",
)

_CATALOG_FACTORS = "(FROM program_factors WHERE program_id IN (SELECT program_id FROM vodinfo WHERE e_bool = 0))"
BUNDLE_LISTS = build_query(
    FIRST_CUTOFF_CTES,
    build_recommendation_ctes(
        audience=_LISTED_SUBSCRIBERS, candidates=_CATALOG_FACTORS
    ),
    _ENTRIES_SELECT,
)

BIAS_BASELINE_LISTS = build_query(
    build_log_ctes(),
    WATCHED_PAIRS_CTE,
    build_bias_ctes(f"pairs WHERE {IS_RATED}"),
    """SELECT subsr_id,
       row_number() OVER (
           PARTITION BY subsr_id ORDER BY round(coalesce(p.bias, 0), 9) DESC, program_id
       )::INTEGER AS rank,
       program_id, (FROM centre) + coalesce(s.bias, 0) + coalesce(p.bias, 0) AS pred_rating
FROM (SELECT * FROM (SELECT DISTINCT subsr_id FROM pairs), (SELECT DISTINCT program_id FROM pairs))
ANTI JOIN links USING (subsr_id, program_id)
LEFT JOIN subscriber_bias s USING (subsr_id) LEFT JOIN program_bias p USING (program_id)
QUALIFY rank <= 10""",
)

POPULARITY_LISTS = build_query(
    build_log_ctes(),
    WATCHED_PAIRS_CTE,
    _VIEWER_COUNTS_CTE,
    f"""SELECT subsr_id, row_number() OVER (PARTITION BY subsr_id ORDER BY viewers DESC, program_id)::INTEGER AS rank,
       program_id, viewers
FROM (SELECT * FROM {_LISTED_SUBSCRIBERS}, chart) ANTI JOIN links USING (subsr_id, program_id)
QUALIFY rank <= 10""",
)
