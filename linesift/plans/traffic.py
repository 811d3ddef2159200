"""Traffic over event time: when hits happen, and from where.

Field 0 of an access line is its event stamp, ``yyyyMMddHHmmss`` followed by
more digits; lines land later than their stamp, sometimes by days, so
reports group by the stamp, not by arrival. A hit needs a usable address
(as in the geolocation jobs) and a stamp whose first fourteen characters
are a valid date and time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.functions.ipv4 import valid_ip_to_num
from linesift.functions.splitting import has_fields, nth_field
from linesift.functions.stamps import stamp_instant, stamp_local
from linesift.plans import geo
from linesift.sources.tables import read_table


def timed_hits(lines: DataFrame) -> DataFrame:
    """``ip_num, event_at``: hits with a usable address and a valid event stamp."""
    v = F.col("value")
    usable = has_fields(v, "|", 2) & F.coalesce(
        F.col("value").rlike(r"^[0-9]{14}") & geo.ip_is_valid(nth_field(v, "|", 1)), F.lit(False)
    )
    return (
        lines.where(usable)
        .select(
            valid_ip_to_num(nth_field(v, "|", 1)).alias("ip_num"),
            stamp_local(nth_field(v, "|", 0)).alias("event_at"),
        )
        .where(F.col("event_at").isNotNull())
    )


def hits_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per hour of event time: ``day, hour, hits``."""
    hits = timed_hits(geo._access_lines(spark, data_dir))
    return hits.groupBy(F.to_date("event_at").alias("day"), F.hour("event_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("hits")
    )


def province_hits_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per (event day, province), misses under the miss label.

    The day is taken before the lookup, so only partial counts are shuffled.
    """
    table = geo.rule_table(geo.parse_rules(geo._rule_lines(spark, data_dir)), disjoint=True)
    hits = timed_hits(geo._access_lines(spark, data_dir)).select("ip_num", F.to_date("event_at").alias("day"))
    return geo.labelled_counts(hits, table, "day").withColumnRenamed("counts", "hits")


TIMED_HITS_SQL = f"""
SELECT ip_num, strptime(substr(stamp, 1, 14), '%Y%m%d%H%M%S') AS event_at
FROM (SELECT ip_num, split_part(value, '|', 1) AS stamp FROM ({geo.ACCESS_SQL}) WHERE ip_num IS NOT NULL)
WHERE regexp_matches(stamp, '^[0-9]{{14}}') AND try_strptime(substr(stamp, 1, 14), '%Y%m%d%H%M%S') IS NOT NULL
"""

HITS_PER_HOUR_SQL = f"""
SELECT CAST(event_at AS DATE) AS day, hour(event_at)::INTEGER AS hour, count(*)::BIGINT AS hits
FROM ({TIMED_HITS_SQL}) GROUP BY 1, 2
"""

PROVINCE_HITS_PER_DAY_SQL = f"""
SELECT CAST(t.event_at AS DATE) AS day, coalesce(r.province, '未知') AS province, count(*)::BIGINT AS hits
FROM ({TIMED_HITS_SQL}) t LEFT JOIN ({geo.DISTINCT_RULES_SQL}) r ON t.ip_num BETWEEN r.start_num AND r.end_num
GROUP BY 1, 2
"""


def late_access_lines_per_day(spark: SparkSession, data_dir: str, late_after_hours: int = 1) -> DataFrame:
    """Per event day: access lines with a valid stamp, and how many landed late.

    A line is late when it was received more than ``late_after_hours`` after
    its event time; ``late_share`` is ``late_lines / lines``. Every line with
    a valid stamp counts, whether or not its address is usable.
    """
    lines = read_table(spark, data_dir, "access_lines").select("value", "received_at")
    stamp = nth_field(F.col("value"), "|", 0)
    stamped = lines.select(
        stamp_local(stamp).alias("event_at"), stamp_instant(stamp).alias("happened"), "received_at"
    ).where(F.col("event_at").isNotNull())
    late = F.col("received_at") > F.col("happened") + F.make_dt_interval(hours=F.lit(late_after_hours))
    per_day = stamped.groupBy(F.to_date("event_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(late, F.lit(1))).alias("late_lines")
    )
    return per_day.withColumn("late_share", F.col("late_lines") / F.col("lines"))


def province_host_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per (province, host) for every host, the table behind the top-hosts report."""
    table = geo.rule_table(geo.parse_rules(geo._rule_lines(spark, data_dir)), disjoint=True)
    v = F.col("value")
    hits = (
        geo._access_lines(spark, data_dir)
        .where(geo._usable(v) & has_fields(v, "|", 3))
        .select(valid_ip_to_num(nth_field(v, "|", 1)).alias("ip_num"), nth_field(v, "|", 2).alias("host"))
    )
    return geo.labelled_counts(hits, table, "host").select("province", "host", F.col("counts").alias("hits"))


LATE_ACCESS_LINES_PER_DAY_SQL = r"""
WITH s AS (
  SELECT received_at, split_part(value, '|', 1) AS stamp FROM access_lines
  WHERE value IS NOT NULL AND value <> '' AND rtrim(value, '|') <> ''
), t AS (
  SELECT received_at, strptime(substr(stamp, 1, 14), '%Y%m%d%H%M%S') AS event_at FROM s
  WHERE regexp_matches(stamp, '^[0-9]{14}') AND try_strptime(substr(stamp, 1, 14), '%Y%m%d%H%M%S') IS NOT NULL
)
SELECT CAST(event_at AS DATE) AS day, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE received_at::TIMESTAMP > event_at + INTERVAL 1 HOUR)::BIGINT AS late_lines,
       (count(*) FILTER (WHERE received_at::TIMESTAMP > event_at + INTERVAL 1 HOUR))::DOUBLE / count(*) AS late_share
FROM t GROUP BY 1
"""

PROVINCE_HOST_HITS_SQL = f"""
SELECT province, host, count(*)::BIGINT AS hits FROM ({geo.LOOKUP_SQL}) WHERE nf >= 3 GROUP BY 1, 2
"""
