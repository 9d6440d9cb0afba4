"""DuckDB reference SQL for the neighbour queries."""

from viewrec.queries.fragments_sql import WATCHED_PAIRS_CTE, build_log_ctes, build_query

_NEIGHBOUR_CTES = """sized AS (SELECT *, count(*) OVER (PARTITION BY program_id) AS viewers FROM links),
overlap AS (
    SELECT a.program_id, b.program_id AS neighbour_id, count(*) AS shared_viewers,
           round(count(*) / sqrt(a.viewers * b.viewers), 9) AS similarity
    FROM sized a JOIN sized b USING (subsr_id) WHERE a.program_id <> b.program_id
    GROUP BY a.program_id, b.program_id, a.viewers, b.viewers),
neighbours AS (
    SELECT program_id,
           row_number() OVER (PARTITION BY program_id ORDER BY similarity DESC, neighbour_id)::INTEGER AS rank,
           neighbour_id, shared_viewers, similarity
    FROM overlap QUALIFY rank <= 10)"""

COWATCH_NEIGHBOURS = build_query(
    build_log_ctes(), WATCHED_PAIRS_CTE, _NEIGHBOUR_CTES, "SELECT * FROM neighbours"
)

COWATCH_LISTS = build_query(
    build_log_ctes(),
    WATCHED_PAIRS_CTE,
    _NEIGHBOUR_CTES,
    """scored AS (
    SELECT subsr_id, neighbour_id AS program_id, round(sum(similarity), 9) AS score,
           first(links.program_id ORDER BY similarity DESC, links.program_id) AS because_of
    FROM links JOIN neighbours USING (program_id) GROUP BY subsr_id, neighbour_id)""",
    """SELECT subsr_id, row_number() OVER (PARTITION BY subsr_id ORDER BY score DESC, program_id)::INTEGER AS rank,
       program_id, score, because_of
FROM scored ANTI JOIN links USING (subsr_id, program_id) QUALIFY rank <= 10""",
)

WATCH_GRAPH_COMPONENTS = build_query(
    build_log_ctes(),
    WATCHED_PAIRS_CTE,
    "ties AS (SELECT DISTINCT a.program_id, b.program_id AS other FROM links a JOIN links b USING (subsr_id))",
    """lowest (program_id, component) USING KEY (program_id) AS (
    SELECT DISTINCT program_id, program_id FROM links
    UNION ALL
    SELECT other, min(changed.component)
    FROM lowest changed JOIN ties USING (program_id) JOIN recurring.lowest known ON known.program_id = other
    WHERE changed.component < known.component GROUP BY other)""",
    """nodes AS (
    SELECT 'program' AS side, program_id AS id, component FROM lowest
    UNION SELECT 'subscriber', subsr_id, component FROM links JOIN lowest USING (program_id))""",
    """SELECT *, count(*) FILTER (side = 'subscriber') OVER (PARTITION BY component) AS subscribers,
       count(*) FILTER (side = 'program') OVER (PARTITION BY component) AS programs
FROM nodes""",
)

RANDOM_WALK_SCORES = build_query(
    build_log_ctes(),
    WATCHED_PAIRS_CTE,
    """arcs AS (
    SELECT false AS at_program, subsr_id AS id, program_id AS target, rating FROM links
    UNION ALL SELECT true, program_id, subsr_id, rating FROM links)""",
    """moves AS (
    SELECT at_program, id, NOT at_program AS to_program, target,
           0.85 * rating / sum(rating) OVER (PARTITION BY at_program, id) AS part
    FROM arcs
    UNION ALL SELECT DISTINCT at_program, id, false, 0, 0.15 FROM arcs)""",
    """walk AS (
    SELECT 0 AS step, false AS at_program, 0::BIGINT AS id, 1::DOUBLE AS mass
    UNION ALL
    SELECT step + 1, to_program, target, sum(mass * part)
    FROM walk JOIN moves USING (at_program, id) WHERE step < 20 GROUP BY 1, 2, 3)""",
    """SELECT id AS program_id, mass AS score, id IN (SELECT program_id FROM links WHERE subsr_id = 0) AS watched
FROM walk WHERE step = 20 AND at_program AND mass > 0""",
)

SIMILAR_PROGRAMS = build_query(
    """vectors AS (
    SELECT program_id, factors::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS length
    FROM program_factors WHERE length > 0)""",
    """cosines AS (
    SELECT a.program_id, b.program_id AS neighbour_id,
           round(list_dot_product(a.v, b.v) / (a.length * b.length), 9) AS similarity
    FROM vectors a JOIN vectors b ON a.program_id <> b.program_id)""",
    """nearest AS (
    SELECT *, row_number() OVER (PARTITION BY program_id ORDER BY similarity DESC, neighbour_id) AS rank
    FROM cosines QUALIFY rank <= 10)""",
    "SELECT program_id, rank::INTEGER AS rank, neighbour_id, similarity FROM nearest",
)
