"""DuckDB SQL equivalents of the model evaluation queries."""

from viewrec.queries.fragments_sql import (
    DATED_LOG_CTES,
    FIRST_CUTOFF_CTES,
    IS_RATED,
    SCORE,
    SERVED_SUBSCRIBERS_CTE,
    TEST_PAIRS,
    TRAIN_PAIRS,
    IS_WATCHED,
    build_bias_ctes,
    build_id_diversity_select,
    build_log_ctes,
    build_recommendation_ctes,
    split,
    build_query,
)


def _build_hit_ctes(length: int = 10) -> str:
    """Build the `hits` (recommendations) and `wanted` (test and training pair counts) CTEs for test subscribers."""
    return f"""{split()},
{build_recommendation_ctes(TEST_PAIRS, TRAIN_PAIRS, length=length)},
hits AS (
    SELECT subsr_id, rank, program_id, coalesce(is_test, false) AS hit,
           count(*) FILTER (is_test) OVER (PARTITION BY subsr_id ORDER BY rank) AS hits_so_far
    FROM lists LEFT JOIN marked USING (subsr_id, program_id)),
wanted AS (
    SELECT subsr_id, count(*) FILTER (is_test) AS targets, count(*) FILTER (NOT is_test) AS trained,
           bool_or(is_test AND program_id <> 0)::INTEGER AS counted
    FROM marked WHERE {IS_WATCHED} GROUP BY 1 HAVING targets > 0)"""


_RANKING_METRIC_CTES = f"""{_build_hit_ctes()},
judged AS (
    SELECT subsr_id, avg(hit::INTEGER) AS precision, sum(hit::INTEGER) / targets AS recall,
           counted * sum(if(hit, hits_so_far / rank, 0)) / least(10, targets) AS map_at_k,
           counted * sum(if(hit, hits_so_far / targets, 0)) / least(10, targets) AS mar_at_k
    FROM wanted JOIN hits USING (subsr_id) GROUP BY subsr_id, targets, counted)"""

_MEAN_METRIC_SELECTS = {
    "Precision": "SELECT avg(precision) FROM judged",
    "Recall": "SELECT avg(recall) FROM judged",
    "MAP": "SELECT avg(map_at_k) FROM judged",
    "MAR": "SELECT avg(mar_at_k) FROM judged",
}


def _union_metric_selects(selects: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS metric, round_even(({select}) * 1e5, 0) / 1e5 AS value"
        for name, select in selects.items()
    )


RECOMMENDATION_HITS = build_query(
    build_log_ctes(),
    _build_hit_ctes(),
    "SELECT subsr_id, program_id FROM hits WHERE hit",
)

HOLDOUT_RUNNING_HITS = build_query(
    build_log_ctes(), _build_hit_ctes(), "SELECT * FROM hits"
)

SUBSCRIBER_RANKING_METRICS = build_query(
    build_log_ctes(), _RANKING_METRIC_CTES, "SELECT * FROM judged"
)

RANKING_METRIC_INTERVALS = build_query(
    build_log_ctes(),
    _RANKING_METRIC_CTES,
    "\nUNION ALL\n".join(
        f"""SELECT '{metric}' AS metric, count(*) AS subscribers, avg({metric}) AS mean,
       stddev_samp({metric}) / sqrt(count(*)) AS standard_error,
       mean - 1.96 * standard_error AS low, mean + 1.96 * standard_error AS high
FROM judged""" for metric in ("precision", "recall", "map_at_k", "mar_at_k")
    ),
)

HOLDOUT_LIST_DIVERSITY = build_query(
    build_log_ctes(), _build_hit_ctes(), build_id_diversity_select(TEST_PAIRS)
)

POPULATION_LIST_DIVERSITY = build_query(
    FIRST_CUTOFF_CTES,
    SERVED_SUBSCRIBERS_CTE,
    build_recommendation_ctes(audience="served"),
    build_id_diversity_select("served"),
)

LIST_OVERLAP_DIVERSITY = build_query(
    build_log_ctes(),
    build_recommendation_ctes(),
    "sized AS (SELECT *, count(*) OVER (PARTITION BY subsr_id) AS length FROM lists)",
    """overlap AS (
    SELECT coalesce(sum(1 / sqrt(a.length * b.length)), 0)
    FROM sized a JOIN sized b USING (program_id) WHERE a.subsr_id <> b.subsr_id)""",
    """SELECT count(DISTINCT subsr_id) AS subscribers,
       1 - (FROM overlap) / nullif(subscribers * (subscribers - 1), 0) AS diversity,
       count(DISTINCT program_id) / (SELECT nullif(count(DISTINCT program_id), 0) FROM pairs) AS coverage
FROM lists""",
)

METRICS_BY_LIST_LENGTH = build_query(
    build_log_ctes(),
    _build_hit_ctes(50),
    "lengths AS (SELECT unnest([5, 10, 20, 50]) AS list_length)",
    """judged AS (
    SELECT list_length, avg(hit::INTEGER) AS precision, sum(hit::INTEGER) / targets AS recall,
           max(hit::INTEGER) AS any_hit
    FROM wanted JOIN hits USING (subsr_id) JOIN lengths ON rank <= list_length
    GROUP BY list_length, subsr_id, targets)""",
    """SELECT list_length, avg(precision) AS precision, avg(recall) AS recall, avg(any_hit) AS hit_rate
FROM lengths LEFT JOIN judged USING (list_length) GROUP BY 1""",
)

METRICS_BY_ACTIVITY = build_query(
    build_log_ctes(),
    _RANKING_METRIC_CTES,
    """SELECT CASE WHEN trained = 0 THEN 'none' WHEN trained < 5 THEN 'light' WHEN trained < 20 THEN 'medium'
            ELSE 'heavy' END AS band,
       bias IS NOT NULL AS known, count(*) AS subscribers, avg(precision) AS precision, avg(recall) AS recall
FROM judged JOIN wanted USING (subsr_id) LEFT JOIN user_factors USING (subsr_id) GROUP BY 1, 2""",
)

RECOMMENDATION_EXPOSURE = build_query(
    build_log_ctes(),
    build_recommendation_ctes(),
    f"""SELECT program_id, viewers, count(rank) AS list_count, avg(rank) AS mean_rank
FROM (SELECT program_id, count(*) FILTER ({IS_WATCHED}) AS viewers FROM pairs GROUP BY 1)
LEFT JOIN lists USING (program_id) GROUP BY 1, 2""",
)

METRICS_SNAPSHOT = build_query(
    build_log_ctes(),
    _RANKING_METRIC_CTES,
    "population AS (SELECT subsr_id FROM userinfo SEMI JOIN pairs USING (subsr_id))",
    build_recommendation_ctes(audience="population", name="full_lists"),
    _union_metric_selects(
        _MEAN_METRIC_SELECTS
        | {
            "test_Diversity": f"SELECT diversity FROM ({build_id_diversity_select(TEST_PAIRS)})",
            "all_Diversity": f"SELECT diversity FROM ({build_id_diversity_select('population', 'full_lists')})",
        }
    ),
)

METRIC_HISTORY = "\nUNION ALL\n".join(
    f"SELECT {week} AS run_week, * FROM ({build_query(build_log_ctes(f'week <= {week}'), _RANKING_METRIC_CTES, _union_metric_selects(_MEAN_METRIC_SELECTS))})"
    for week in (40, 41, 42)
)

BIAS_BASELINE_RMSE = build_query(
    build_log_ctes(),
    split(IS_RATED),
    build_bias_ctes(f"marked WHERE {IS_RATED} AND NOT is_test"),
    """SELECT (SELECT count(*) FROM known) AS train_pairs, count(*) AS test_pairs,
       sqrt(avg(
           (least(greatest((FROM centre) + coalesce(s.bias, 0) + coalesce(p.bias, 0), 0), 1) - rating) ** 2
       )) AS rmse
FROM marked LEFT JOIN subscriber_bias s USING (subsr_id) LEFT JOIN program_bias p USING (program_id)
WHERE is_test""",
)


def _build_backtest_query(scores_sql: str) -> str:
    """Build a weekly backtest ranked by descending `merit`, which `scores_sql` selects per `wanted` row and candidate."""
    return build_query(
        DATED_LOG_CTES,
        f"firsts AS (SELECT subsr_id, program_id, min(week) AS week FROM activity WHERE {IS_WATCHED} GROUP BY 1, 2)",
        """wanted AS (
    SELECT subsr_id, week - 1 AS run_week, count(*) AS targets FROM firsts WHERE week > 40 GROUP BY 1, 2)""",
        f"""lists AS (
    SELECT subsr_id, run_week, coalesce(week = run_week + 1, false) AS hit
    FROM ({scores_sql}) LEFT JOIN firsts USING (subsr_id, program_id)
    WHERE week IS NULL OR week > run_week
    QUALIFY row_number() OVER (PARTITION BY subsr_id, run_week ORDER BY merit DESC, program_id) <= 10)""",
        """judged AS (
    SELECT run_week, targets, count(hit) AS length, count(*) FILTER (hit) AS found
    FROM wanted LEFT JOIN lists USING (subsr_id, run_week) GROUP BY subsr_id, run_week, targets)""",
        """SELECT run_week, count(*) AS subscribers, sum(found)::BIGINT AS hits,
       avg(found / greatest(length, 1)) AS precision, avg(found / targets) AS recall
FROM judged GROUP BY 1""",
    )


POPULARITY_BACKTEST = _build_backtest_query("""SELECT * FROM wanted JOIN (
        SELECT run_week, program_id, count(*) AS merit
        FROM (SELECT DISTINCT run_week FROM wanted) JOIN firsts ON week <= run_week GROUP BY 1, 2
    ) USING (run_week)""")

MODEL_BACKTEST = _build_backtest_query(
    f"""SELECT subsr_id, run_week, program_id, {SCORE} AS merit
    FROM wanted LEFT JOIN user_factors u USING (subsr_id), program_factors p"""
)
