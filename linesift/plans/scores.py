"""Scored users: ``name age score`` lines, ordered by score, then age.

Lines are split on the single space; fields 1 and 2 must be integers within
INT range (optional sign, ASCII digits). The full order ranks every row with
the distributed ranking operator; the top-k plans as a per-task top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.functions.numbers import parse_integer
from linesift.functions.policy import keep_parsed
from linesift.functions.splitting import has_fields, nth_field
from linesift.operators.ranking import top_k, with_global_rank
from linesift.sources.tables import id_columns, read_table


def score_order() -> list:
    """Score descending, then age ascending, then name ascending."""
    return [F.desc("fv"), F.asc("age"), F.asc("name")]


def parse_scores(lines: DataFrame, on_error: str = "skip") -> DataFrame:
    """``line_id, name, age, fv`` for lines whose age and score parse; others skipped (or fail the job)."""
    v = F.col("value")
    age = parse_integer(nth_field(v, " ", 1), "int")
    fv = parse_integer(nth_field(v, " ", 2), "int")
    ok = has_fields(v, " ", 3) & age.isNotNull() & fv.isNotNull()
    return keep_parsed(lines, ok, on_error, "score line").select(
        *id_columns(lines), nth_field(v, " ", 0).alias("name"), age.alias("age"), fv.alias("fv")
    )


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_scores(read_table(spark, data_dir, "score_lines").select("line_id", "value"))


def parse_scored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score lines as typed rows."""
    return _scores(spark, data_dir)


def scored_user_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed user with its position in the score-then-age order."""
    ranked = with_global_rank(_scores(spark, data_dir), score_order(), tiebreak=["line_id"])
    return ranked.select("name", "age", "fv", "rank")


def scored_users_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best users in the score-then-age order."""
    return top_k(_scores(spark, data_dir).select("name", "age", "fv"), score_order(), k)


SCORES_SQL = r"""
WITH s AS (
  SELECT line_id, CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS f
  FROM score_lines
)
SELECT line_id, f[1] AS name, TRY_CAST(f[2] AS INTEGER) AS age, TRY_CAST(f[3] AS INTEGER) AS fv
FROM s
WHERE len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

PARSE_SCORED_USERS_SQL = SCORES_SQL

SCORED_USER_ORDER_SQL = f"""
SELECT name, age, fv, row_number() OVER (ORDER BY fv DESC, age, name)::INTEGER AS rank FROM ({SCORES_SQL})
"""

SCORED_USERS_TOP_K_SQL = f"SELECT * FROM ({SCORED_USER_ORDER_SQL}) WHERE rank <= 10"
