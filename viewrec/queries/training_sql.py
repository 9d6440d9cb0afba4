"""DuckDB SQL equivalent of the alternating bias fit, the only training query that can be expressed in SQL."""

from viewrec.queries.fragments_sql import (
    IS_RATED,
    build_bias_ctes,
    build_log_ctes,
    build_query,
)

ALTERNATING_RATING_BIASES = build_query(
    build_log_ctes(),
    build_bias_ctes(f"pairs WHERE {IS_RATED}", passes=10),
    """SELECT 'subscriber' AS side, subsr_id AS id, ratings, (FROM centre) AS global_mean, bias FROM subscriber_bias
UNION ALL SELECT 'program', program_id, ratings, (FROM centre), bias FROM program_bias""",
)
