"""DuckDB SQL equivalents of the data preparation queries."""

from viewrec.queries.fragments_sql import (
    CORRECTED_CATALOG_CTES,
    DATED_LOG_CTES,
    FIRST_CUTOFF_CTES,
    IS_RATED,
    WATCH_RATIO,
    IS_USABLE,
    VALID_CATALOG_CTE,
    IS_WATCHED,
    WEEK,
    build_log_ctes,
    split,
    build_query,
)


def _build_rule_selects(table: str, **failure_count_exprs: str) -> list[str]:
    return [
        f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS total_rows, {count_expr} AS failed_rows
        FROM {table}"""
        for rule, count_expr in failure_count_exprs.items()
    ]


def _count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def _build_log_rules(table: str) -> list[str]:
    return _build_rule_selects(
        table,
        excluded=_count_where("e_bool IS DISTINCT FROM 0"),
        null_id=_count_where("subsr_id IS NULL OR program_id IS NULL"),
        null_time=_count_where("log_dt IS NULL"),
        unknown_subscriber="count(subsr_id) - "
        + _count_where("subsr_id IN (FROM userinfo)"),
        unknown_program="count(program_id) - "
        + _count_where(
            "program_id IN (SELECT program_id FROM vodinfo WHERE e_bool = 0)"
        ),
        repeated_row=f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))",
    )


def _build_id_rules(table: str, id_col: str) -> list[str]:
    return _build_rule_selects(
        table,
        null_id=f"count(*) - count({id_col})",
        repeated_id=f"count({id_col}) - count(DISTINCT {id_col})",
    )


SOURCE_VALIDATION_REPORT = "\nUNION ALL\n".join(
    _build_log_rules("vods_sumut")
    + _build_log_rules("contlog")
    + _build_rule_selects("vods_sumut", no_ratio=_count_where(f"{WATCH_RATIO} IS NULL"))
    + _build_rule_selects(
        "vods_sumut", odd_ratio=_count_where(f"{WATCH_RATIO} NOT BETWEEN 0 AND 1")
    )
    + _build_rule_selects("vodinfo", excluded=_count_where("e_bool IS DISTINCT FROM 0"))
    + _build_id_rules("vodinfo", "program_id")
    + _build_id_rules("userinfo", "subsr_id")
)

WATCH_RATIOS = f"""
SELECT subsr_id, program_id, program_name, episode_num, log_dt,
       if(isnan(use_tms), NULL, use_tms) AS use_tms, if(isnan(disp_rtm_sec), NULL, disp_rtm_sec) AS disp_rtm_sec,
       count_watch, month, {WATCH_RATIO} AS use_tms_ratio, {WEEK} AS log_week
FROM vods_sumut WHERE {IS_USABLE}"""

_CLICK_RECENCY_CTE = """click_ages AS (
    SELECT *, (epoch_us(max(log_dt) OVER ()) - epoch_us(log_dt)) // 86400000000 AS recency
    FROM activity WHERE NOT is_watch)"""

CLICK_RECENCY_DAYS = build_query(
    FIRST_CUTOFF_CTES,
    _CLICK_RECENCY_CTE,
    "SELECT subsr_id, program_id, log_dt, recency FROM click_ages",
)

PAIR_FEATURES = build_query(
    FIRST_CUTOFF_CTES,
    _CLICK_RECENCY_CTE,
    """clicked AS (
    SELECT subsr_id, program_id, count(program_name) AS n, min(recency) AS age FROM click_ages GROUP BY ALL)""",
    """viewed AS (
    SELECT subsr_id, program_id, count(rating) AS n, max(rating) AS best FROM activity WHERE is_watch GROUP BY ALL)""",
    """SELECT subsr_id, program_id,
       if(c.n IS NULL, NULL, least(c.n, (SELECT quantile_cont(n, 0.95) FROM clicked))) AS click_cnt,
       (SELECT max(age) FROM clicked) - age AS click_recency, best AS watch_tms_max,
       if(v.n IS NULL, NULL, least(v.n, (SELECT quantile_cont(n, 0.95) FROM viewed))) AS watch_cnt
FROM clicked c FULL JOIN viewed v USING (subsr_id, program_id)""",
)

COUNT_CAP_THRESHOLDS = build_query(
    DATED_LOG_CTES,
    """counts AS (
    SELECT run_week, if(is_watch, 'watch_cnt', 'click_cnt') AS feature,
           if(is_watch, count(rating), count(program_name)) AS n
    FROM (SELECT DISTINCT week AS run_week FROM activity WHERE week >= 40) JOIN activity ON week <= run_week
    GROUP BY run_week, is_watch, subsr_id, program_id)""",
    "caps AS (SELECT run_week, feature, round(quantile_cont(n, 0.95), 6) AS cap FROM counts GROUP BY ALL)",
    """SELECT run_week, feature, count(*) AS pairs, cap, count(*) FILTER (n > cap) AS capped_pairs, max(n) AS largest
FROM counts JOIN caps USING (run_week, feature) GROUP BY run_week, feature, cap""",
)

CATALOG_AUDIENCE = build_query(
    FIRST_CUTOFF_CTES,
    VALID_CATALOG_CTE,
    "audience AS (SELECT program_id, count(DISTINCT subsr_id) AS click_cnt FROM activity GROUP BY 1)",
    "SELECT * FROM catalog LEFT JOIN audience USING (program_id)",
)

CATALOG_CLICK_TOTALS = build_query(
    build_log_ctes(),
    VALID_CATALOG_CTE,
    "totals AS (SELECT program_id, count(log_dt) FILTER (NOT is_watch) AS click_cnt FROM activity GROUP BY 1)",
    "SELECT * FROM catalog LEFT JOIN totals USING (program_id)",
)

GENRE_PATCH_MERGE = build_query(CORRECTED_CATALOG_CTES, "SELECT * FROM corrected")

ELIGIBLE_SUBSCRIBERS = build_query(
    FIRST_CUTOFF_CTES,
    """SELECT DISTINCT subsr_id, subsr_id IN (SELECT subsr_id FROM pairs) AS logged
FROM userinfo WHERE subsr_id < (SELECT max(subsr_id) FROM pairs)""",
)

WEEKLY_RATINGS = build_query(
    FIRST_CUTOFF_CTES, "SELECT *, if(rating > 0, 1, NULL) AS watched FROM pairs"
)

TRAIN_TEST_SPLIT = build_query(
    build_log_ctes(),
    split(IS_RATED),
    "SELECT *, if(is_test, NULL, rating) AS train_rating FROM marked",
)

INDEXED_INTERACTIONS = build_query(
    build_log_ctes(),
    """SELECT subsr_id, program_id, dense_rank() OVER (ORDER BY subsr_id) - 1 AS user_index,
       dense_rank() OVER (ORDER BY program_id) - 1 AS item_index, 1 AS interaction, rating AS weight
FROM pairs QUALIFY rating IS NOT NULL""",
)

WEIGHTED_INTERACTIONS = build_query(
    FIRST_CUTOFF_CTES,
    "SELECT subsr_id, program_id, 1 AS interaction, rating AS weight FROM pairs WHERE rating > 0",
)

RATING_MATRIX = build_query(
    build_log_ctes(),
    f"""SELECT subsr_id, coalesce(list(program_id ORDER BY program_id) FILTER ({IS_RATED}), []) AS program_ids,
       coalesce(list(rating ORDER BY program_id) FILTER ({IS_RATED}), []) AS ratings,
       (SELECT count(DISTINCT program_id) FROM pairs) - count(rating) AS empty_cells
FROM pairs GROUP BY 1""",
)

SEEN_MATRIX = build_query(
    FIRST_CUTOFF_CTES,
    split(),
    f"""SELECT subsr_id, coalesce(list(program_id ORDER BY program_id) FILTER ({IS_WATCHED} AND NOT is_test), []) AS seen,
       (SELECT count(DISTINCT program_id) FROM pairs) - len(seen) AS candidates,
       count(*) FILTER (is_test OR NOT {IS_WATCHED}) AS touched_candidates
FROM marked GROUP BY 1""",
)

HOLDOUT_TARGETS = build_query(
    FIRST_CUTOFF_CTES,
    split(),
    f"""SELECT subsr_id, list(program_id ORDER BY program_id) FILTER (is_test) AS targets,
       count(*) FILTER (is_test) AS n_targets, count(*) FILTER (NOT is_test) AS n_train
FROM marked WHERE {IS_WATCHED} GROUP BY 1 HAVING n_targets > 0""",
)
