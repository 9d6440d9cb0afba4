"""Common table expressions (CTEs) shared by the DuckDB reference queries.

These favor readability over speed: recommendations are computed by scoring every subscriber-program pair.
"""

WEEK = "CAST(strftime(log_dt, '%U') AS INTEGER)"
WEEK_START = "CAST(log_dt AS DATE) - CAST(dayofweek(log_dt) AS INTEGER)"
WATCH_RATIO = (
    "CASE WHEN isfinite(use_tms / disp_rtm_sec) THEN use_tms / disp_rtm_sec END"
)
IS_USABLE = "e_bool = 0 AND subsr_id IS NOT NULL AND program_id IS NOT NULL"
IS_WATCHED = "coalesce(rating > 0, false)"
IS_RATED = "rating IS NOT NULL"
SCORE = """coalesce(u.bias::DOUBLE, 0) + coalesce(p.bias::DOUBLE, 0)
        + coalesce(list_dot_product(u.factors::DOUBLE[], p.factors::DOUBLE[]), 0)"""


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def build_log_ctes(condition: str = "true") -> str:
    """Build the `activity` (valid watch and click rows matching `condition`) and `pairs` (max rating per pair) CTEs."""
    return f"""activity AS (
    SELECT * FROM (
        SELECT subsr_id, program_id, program_name, log_dt, {WEEK} AS week, true AS is_watch, {WATCH_RATIO} AS rating
        FROM vods_sumut WHERE {IS_USABLE}
        UNION ALL
        SELECT subsr_id, program_id, program_name, log_dt, {WEEK}, false, NULL FROM contlog WHERE {IS_USABLE}
    ) WHERE {condition}),
pairs AS (SELECT subsr_id, program_id, max(rating) AS rating FROM activity GROUP BY ALL)"""


def split(eligible: str = IS_WATCHED) -> str:
    """Build the `marked` CTE, which sets `is_test` on the 25% of eligible pairs with the lowest hashes."""
    return f"""marked AS (
    SELECT *, ({eligible}) AND row_number() OVER (
            PARTITION BY {eligible} ORDER BY md5('0:' || subsr_id || ':' || program_id)
        ) <= ceil(count(*) OVER (PARTITION BY {eligible}) / 4) AS is_test
    FROM pairs)"""


def build_recommendation_ctes(
    audience: str = "pairs",
    seen: str = f"pairs WHERE {IS_WATCHED}",
    candidates: str = "pairs",
    length: int = 10,
    name: str = "lists",
) -> str:
    """Build a CTE of the stored model's recommendations; `audience`, `seen` and `candidates` are FROM clauses."""
    return f"""{name} AS (
    SELECT subsr_id, program_id, {SCORE} AS pred_rating,
           row_number() OVER (PARTITION BY subsr_id ORDER BY pred_rating DESC, program_id)::INTEGER AS rank
    FROM (
        SELECT * FROM (SELECT DISTINCT subsr_id FROM {audience}), (SELECT DISTINCT program_id FROM {candidates})
    ) ANTI JOIN (SELECT * FROM {seen}) USING (subsr_id, program_id)
    LEFT JOIN user_factors u USING (subsr_id) LEFT JOIN program_factors p USING (program_id)
    QUALIFY rank <= {length})"""


def build_id_diversity_select(audience: str, recommendations: str = "lists") -> str:
    """Build a SELECT of audience size and diversity (1 - mean pairwise cosine similarity of program ID lists)."""
    unit_vectors = f"""(SELECT subsr_id, rank,
        program_id / nullif(sqrt(sum(program_id::DOUBLE ** 2) OVER (PARTITION BY subsr_id)), 0) AS part FROM {recommendations})"""
    cosine_sum = f"""SELECT coalesce(sum(a.part * b.part), 0)
        FROM {unit_vectors} a JOIN {unit_vectors} b USING (rank) WHERE a.subsr_id <> b.subsr_id"""
    return f"""SELECT count(DISTINCT subsr_id) AS subscribers,
       1 - ({cosine_sum}) / nullif(subscribers * (subscribers - 1), 0) AS diversity
FROM {audience}"""


def build_bias_ctes(ratings: str, passes: int = 1) -> str:
    """Build the `centre` (global mean), `program_bias` and `subscriber_bias` CTEs; `ratings` is a FROM clause."""
    ctes = [
        f"known AS (SELECT subsr_id, program_id, rating FROM {ratings})",
        "centre AS (SELECT coalesce(avg(rating), 0) AS mean FROM known)",
        "subscriber_0 AS (SELECT DISTINCT subsr_id, 0.0 AS bias FROM known)",
    ]
    regularized_bias = "count(*) AS ratings, sum(rating - (FROM centre) - bias) / (10 + count(*)) AS bias FROM known"
    for iteration in range(1, passes + 1):
        ctes += [
            f"""program_{iteration} AS (
                SELECT program_id, {regularized_bias} JOIN subscriber_{iteration - 1} USING (subsr_id) GROUP BY 1)""",
            f"subscriber_{iteration} AS (SELECT subsr_id, {regularized_bias} JOIN program_{iteration} USING (program_id) GROUP BY 1)",
        ]
    ctes += [
        f"program_bias AS (FROM program_{passes})",
        f"subscriber_bias AS (FROM subscriber_{passes})",
    ]
    return ",\n".join(ctes)


FIRST_CUTOFF_CTES = build_log_ctes("week <= 40")
DATED_LOG_CTES = build_log_ctes("log_dt IS NOT NULL")
WATCHED_PAIRS_CTE = f"links AS (SELECT * FROM pairs WHERE {IS_WATCHED})"
TEST_PAIRS = "marked WHERE is_test"
TRAIN_PAIRS = f"marked WHERE {IS_WATCHED} AND NOT is_test"

VALID_CATALOG_CTE = "catalog AS (SELECT * EXCLUDE (e_bool) FROM vodinfo WHERE e_bool = 0 AND program_id IS NOT NULL)"

CORRECTED_CATALOG_CTES = f"""{VALID_CATALOG_CTE},
corrected AS (
    SELECT catalog.* REPLACE (coalesce(fix, program_genre) AS program_genre), fix IS NOT NULL AS patched
    FROM catalog LEFT JOIN (
        SELECT program_id, arg_max(program_genre, patch_id) AS fix
        FROM genre_patches WHERE program_genre IS NOT NULL GROUP BY 1
    ) USING (program_id))"""

SERVED_SUBSCRIBERS_CTE = """served AS (
    SELECT DISTINCT subsr_id FROM userinfo SEMI JOIN pairs USING (subsr_id)
    WHERE subsr_id < (SELECT max(subsr_id) FROM pairs))"""
