"""How visitors move between sites, and how fast they send requests.

Requests are those of ``linesift.plans.requests``. Lines equal in ``line_id``
are copies of one line and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesift.operators.neighbours import with_neighbour
from linesift.plans.requests import REQUESTS_SQL, VISIT_GAP_SECONDS, parse_requests
from linesift.sources.tables import read_table

PEAK_SECONDS = 60
#: Seconds of one address that are ordered together.
SLOT_SECONDS = 3600


def _requests(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    lines = read_table(spark, data_dir, "access_lines").select("line_id", "value")
    return parse_requests(lines, *fields).withColumn("at", F.unix_seconds("event_time")).drop("event_time")


def moves_between_hosts(requests: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """``host, next_host, moves, share`` from ``line_id, ip_num, at, host``.

    ``next_host`` is the host of the address's next request, or '' if none comes
    within ``gap_seconds``; ``share`` is the part of the host's requests that go there.
    """
    slot = F.floor(F.col("at") / SLOT_SECONDS)
    ordered = with_neighbour(requests, ["ip_num"], ["at", "line_id"], ["host"], slot, "next")
    # Copies of a line stand next to each other; the last one sees the next line.
    once = ordered.where(F.col("next").isNull() | (F.col("next.line_id") != F.col("line_id")))
    stays = F.col("next.at") - F.col("at") <= gap_seconds
    moves = once.groupBy("host", F.when(stays, F.col("next.host")).otherwise("").alias("next_host")).agg(
        F.count(F.lit(1)).alias("moves")
    )
    of_host = F.sum("moves").over(Window.partitionBy("host"))
    return moves.withColumn("share", F.col("moves") / of_host)


def host_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which host visitors open next after each host, and how often they leave there."""
    return moves_between_hosts(_requests(spark, data_dir, "host").where("host != ''"))


def busiest_windows(requests: DataFrame, seconds: int = PEAK_SECONDS) -> DataFrame:
    """``ip_num, hits, peak_hits, peak_start`` from ``line_id, ip_num, at``.

    A window begins with a request and lasts ``seconds``; the earliest of the
    fullest windows is reported. Requests are first counted per second. An
    address's seconds are cut into slots, and those that windows of the slot
    before reach into go to that slot too.
    """
    per_second = requests.groupBy("ip_num", "at").agg(F.count_distinct("line_id").alias("n"))
    slot = F.floor(F.col("at") / SLOT_SECONDS)
    reached = F.floor((F.col("at") - (seconds - 1)) / SLOT_SECONDS)
    placed = per_second.withColumn("slot", F.explode(F.sequence(reached, slot))).withColumn("own", F.col("slot") == slot)
    window = Window.partitionBy("ip_num", "slot").orderBy("at").rangeBetween(0, seconds - 1)
    full = placed.withColumn("held", F.sum("n").over(window)).where("own")
    peaks = full.groupBy("ip_num").agg(
        F.sum("n").alias("hits"), F.max(F.struct("held", (-F.col("at")).alias("back"))).alias("peak")
    )
    start = F.timestamp_seconds(-F.col("peak.back")).alias("peak_start")
    return peaks.select("ip_num", "hits", F.col("peak.held").alias("peak_hits"), start)


def ip_peak_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address's busiest 60 seconds."""
    return busiest_windows(_requests(spark, data_dir))


# DuckDB SQL for the jobs above, over views named like the tables.
HOST_FLOW_SQL = f"""
WITH h AS (SELECT DISTINCT line_id, ip_num, event_time, host FROM ({REQUESTS_SQL}) WHERE host <> ''),
     n AS (SELECT host, event_time, lead(host) OVER w AS after, lead(event_time) OVER w AS then_at
           FROM h WINDOW w AS (PARTITION BY ip_num ORDER BY event_time, line_id)),
     m AS (SELECT host, CASE WHEN then_at - event_time <= INTERVAL 1800 SECOND THEN after ELSE '' END AS next_host,
                  count(*)::BIGINT AS moves FROM n GROUP BY 1, 2)
SELECT *, moves / sum(moves) OVER (PARTITION BY host) AS share FROM m
"""

IP_PEAK_MINUTE_SQL = f"""
WITH h AS (SELECT DISTINCT line_id, ip_num, event_time FROM ({REQUESTS_SQL})),
     w AS (SELECT *, count(*) OVER (PARTITION BY ip_num ORDER BY event_time
                                    RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS held FROM h),
     p AS (SELECT *, max(held) OVER (PARTITION BY ip_num) AS most, count(*) OVER (PARTITION BY ip_num) AS hits FROM w)
SELECT ip_num, any_value(hits)::BIGINT AS hits, any_value(most)::BIGINT AS peak_hits, min(event_time) AS peak_start
FROM p WHERE held = most GROUP BY ip_num
"""
