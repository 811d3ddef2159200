"""Users and nations: comma-delimited lines joined on the nation code.

Users are ``id,name,nation_code`` (id an integer); nations are
``nation_code,native_name``. Codes match exactly. The nation list is a small
lookup table: Spark broadcasts it by its measured size, and adaptive
execution falls back to a shuffle join with skew splitting if it ever grows.
Counting per nation aggregates users before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.functions.numbers import parse_integer
from linesift.functions.policy import keep_parsed
from linesift.functions.splitting import has_fields, nth_field
from linesift.sources.tables import id_columns, read_table, table_path


def _user_id(value: Column) -> Column:
    return parse_integer(nth_field(value, ",", 0), "long")


def _user_ok(value: Column) -> Column:
    return has_fields(value, ",", 3) & _user_id(value).isNotNull()


def parse_users(lines: DataFrame, on_error: str = "skip") -> DataFrame:
    """``line_id, id, name, enation`` for lines with 3+ fields and an integer id; others skipped (or fail)."""
    v = F.col("value")
    return keep_parsed(lines, _user_ok(v), on_error, "user line").select(
        *id_columns(lines), _user_id(v).alias("id"), nth_field(v, ",", 1).alias("name"), nth_field(v, ",", 2).alias("enation")
    )


def malformed_users(lines: DataFrame) -> DataFrame:
    """User lines that cannot be parsed, as stored."""
    return lines.where(~F.coalesce(_user_ok(F.col("value")), F.lit(False))).select(*id_columns(lines), "value")


def parse_nations(lines: DataFrame) -> DataFrame:
    """``ename, cname`` for lines with at least two fields."""
    v = F.col("value")
    return lines.where(has_fields(v, ",", 2)).select(
        nth_field(v, ",", 0).alias("ename"), nth_field(v, ",", 1).alias("cname")
    )


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_users(read_table(spark, data_dir, "user_lines").select("line_id", "value"))


def _nations(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_nations(spark.read.parquet(table_path(data_dir, "nation_lines")).select("value"))


def parse_user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """User lines as typed rows."""
    return _users(spark, data_dir)


def users_nations_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with their nation names, through SQL over two views; unmatched users dropped."""
    _users(spark, data_dir).createOrReplaceTempView("v_users")
    _nations(spark, data_dir).createOrReplaceTempView("v_nations")
    return spark.sql(
        "SELECT u.id, u.name, u.enation, n.ename, n.cname FROM v_users u JOIN v_nations n ON u.enation = n.ename"
    )


def users_nations_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with their nation names; unmatched users keep NULL nation columns."""
    users, nations = _users(spark, data_dir), _nations(spark, data_dir)
    return users.join(nations, users["enation"] == nations["ename"], "left").select(
        "id", "name", "enation", "ename", "cname"
    )


def users_without_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose nation code has no nation line."""
    users, nations = _users(spark, data_dir), _nations(spark, data_dir)
    return users.join(nations, users["enation"] == nations["ename"], "left_anti").select("id", "name", "enation")


def users_per_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per nation code with the smallest matching native name (NULL if none)."""
    per_code = _users(spark, data_dir).groupBy("enation").agg(F.count(F.lit(1)).alias("users"))
    names = _nations(spark, data_dir).groupBy("ename").agg(F.min("cname").alias("cname"))
    return per_code.join(names, per_code["enation"] == names["ename"], "left").select("enation", "cname", "users")


def nation_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of nation lines that parse."""
    return _nations(spark, data_dir).agg(F.count(F.lit(1)).alias("counts"))


USERS_SQL = r"""
WITH s AS (
  SELECT line_id, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM user_lines
)
SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS name, f[3] AS enation
FROM s WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
"""

NATIONS_SQL = r"""
WITH s AS (
  SELECT CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM nation_lines
)
SELECT f[1] AS ename, f[2] AS cname FROM s WHERE len(f) >= 2
"""

PARSE_USERS_SQL = USERS_SQL

USERS_NATIONS_INNER_SQL = f"""
SELECT u.id, u.name, u.enation, n.ename, n.cname FROM ({USERS_SQL}) u JOIN ({NATIONS_SQL}) n ON u.enation = n.ename
"""

USERS_NATIONS_LEFT_SQL = f"""
SELECT u.id, u.name, u.enation, n.ename, n.cname
FROM ({USERS_SQL}) u LEFT JOIN ({NATIONS_SQL}) n ON u.enation = n.ename
"""

USERS_WITHOUT_NATION_SQL = f"""
SELECT id, name, enation FROM ({USERS_SQL}) u
WHERE NOT EXISTS (SELECT 1 FROM ({NATIONS_SQL}) n WHERE n.ename = u.enation)
"""

USERS_PER_NATION_SQL = f"""
SELECT u.enation, min(n.cname) AS cname, count(*)::BIGINT AS users
FROM ({USERS_SQL}) u LEFT JOIN (SELECT ename, min(cname) AS cname FROM ({NATIONS_SQL}) GROUP BY ename) n
  ON u.enation = n.ename
GROUP BY u.enation
"""

NATION_ROW_COUNT_SQL = f"SELECT count(*)::BIGINT AS counts FROM ({NATIONS_SQL})"
