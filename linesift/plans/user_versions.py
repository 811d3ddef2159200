"""Users' former names and nations, kept as versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.operators.neighbours import with_neighbour
from linesift.operators.ranking import with_global_rank
from linesift.plans.users import USERS_SQL, malformed_users, parse_users
from linesift.session import fresh_folder
from linesift.sources.tables import read_table

#: Line ids of one user that are ordered together.
SLOT_LINES = 100_000


def user_versions(users: DataFrame) -> DataFrame:
    """``id, version, name, enation, valid_from, valid_to`` from ``line_id, id, name, enation``.

    Lines apply in ``line_id`` order. One that repeats what the user's line
    before it says changes nothing; any other starts a version, which holds from
    its ``line_id`` up to that of the next version (NULL: it still holds).
    """
    facts, slot = ["name", "enation"], F.floor(F.col("line_id") / SLOT_LINES)
    known = with_neighbour(users, ["id"], ["line_id"], facts, slot, "before", ahead=False)
    same = [F.col(c).eqNullSafe(F.col(f"before.{c}")) for c in facts]
    changes = known.where(F.col("before").isNull() | ~(same[0] & same[1])).drop("before")
    numbered = with_global_rank(changes, ["line_id"], "version", group=["id"])
    return with_neighbour(numbered, ["id"], ["line_id"], [], slot, "next").select(
        "id", "version", *facts, F.col("line_id").alias("valid_from"), F.col("next.line_id").alias("valid_to")
    )


def user_history(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Store all versions, and the unusable lines as received, in new tables under ``history_dir``; return the versions."""
    base = history_dir or fresh_folder(spark, "user-history")
    lines = read_table(spark, data_dir, "user_lines").select("line_id", "value")
    user_versions(parse_users(lines)).write.parquet(f"{base}/versions")
    malformed_users(lines).write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/versions")


# DuckDB SQL for the job above, over views named like the tables.
USER_HISTORY_SQL = f"""
WITH u AS (SELECT *, lag(line_id) OVER w AS earlier, lag(name) OVER w AS old_name, lag(enation) OVER w AS old_nation
           FROM ({USERS_SQL}) WINDOW w AS (PARTITION BY id ORDER BY line_id))
SELECT id, (row_number() OVER w)::INTEGER AS version, name, enation, line_id AS valid_from, lead(line_id) OVER w AS valid_to
FROM u WHERE earlier IS NULL OR name IS DISTINCT FROM old_name OR enation IS DISTINCT FROM old_nation
WINDOW w AS (PARTITION BY id ORDER BY line_id)
"""
