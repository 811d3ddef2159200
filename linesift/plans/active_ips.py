"""Active addresses per province over any span of days, from stored daily summaries.

A summary is a HyperLogLog sketch of the addresses that one province sent hits
from on one day: a few kilobytes, however many there were. Sketches merge without
loss, so weeks and months are answered from the summaries and never from the log.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesift.operators.ranges import BinnedRanges, range_lookup
from linesift.plans.geo import DISTINCT_RULES_SQL, MISS_LABEL, parse_rules, rule_table
from linesift.plans.requests import REQUESTS_SQL, parse_requests
from linesift.session import fresh_folder
from linesift.sources.tables import read_table

#: 2**14 registers: estimates are off by 0.8% as a rule, and by 5% practically never.
SKETCH_BITS = 14
SPANS = (1, 7, 30)
SUMMARY = "province string, sketch binary, day date"


def store_daily_summaries(lines: DataFrame, rules: BinnedRanges, path: str) -> None:
    """Summarise access lines per province and UTC day into the table at ``path``, stored by day.

    The days that ``lines`` cover are written anew and others left alone, so a day's lines belong in one call.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int")).alias("day")
    uses = parse_requests(lines).select("ip_num", day)
    if not rules.broadcast:
        uses = uses.distinct()  # the join then meets a hot address once a day
    located = range_lookup(uses, "ip_num", rules, "province", MISS_LABEL)
    summaries = located.groupBy("province", "day").agg(F.hll_sketch_agg("ip_num", F.lit(SKETCH_BITS)).alias("sketch"))
    writer = summaries.select("province", "sketch", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries: ``province, sketch, day``."""
    return spark.read.schema(SUMMARY).parquet(path)


def active_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """``province, ips``: the estimated number of distinct addresses from ``first`` to ``last``, both included."""
    days = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    return days.groupBy("province").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("ips"))


def active_per_day(summaries: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """``province, day`` and ``ips_<n>d`` for each of ``spans``: distinct addresses in the n calendar days ending then.

    Each summary is merged into the later days of its province that it counts for, at most the longest span.
    """
    in_order = Window.partitionBy("province").orderBy(F.unix_date("day")).rangeBetween(0, max(spans) - 1)
    served = summaries.withColumn("ends", F.collect_list("day").over(in_order)).withColumn("end", F.explode("ends"))
    age = F.date_diff("end", "day")
    merged = [F.hll_union_agg(F.when(age < n, F.col("sketch"))) for n in spans]
    return served.groupBy("province", F.col("end").alias("day")).agg(
        *[F.hll_sketch_estimate(sketch).alias(f"ips_{n}d") for sketch, n in zip(merged, spans, strict=True)]
    )


def active_ips_per_province(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """Each province's daily, weekly and monthly active addresses; the summaries go to ``summary_path`` (a new folder)."""
    path = summary_path or fresh_folder(spark, "daily-ips")
    rules = rule_table(parse_rules(read_table(spark, data_dir, "rule_lines")), disjoint=True)
    store_daily_summaries(read_table(spark, data_dir, "access_lines"), rules, path)
    return active_per_day(read_summaries(spark, path))


#: The exact numbers that ``active_ips_per_province`` estimates.
ACTIVE_IPS_SQL = f"""
WITH u AS (
  SELECT DISTINCT coalesce(r.province, '{MISS_LABEL}') AS province, event_time::DATE AS day, ip_num
  FROM ({REQUESTS_SQL}) LEFT JOIN ({DISTINCT_RULES_SQL}) r ON ip_num BETWEEN r.start_num AND r.end_num
)
SELECT d.province, d.day, count(DISTINCT ip_num) FILTER (WHERE u.day = d.day)::BIGINT AS ips_1d,
       count(DISTINCT ip_num) FILTER (WHERE u.day > d.day - 7)::BIGINT AS ips_7d, count(DISTINCT ip_num)::BIGINT AS ips_30d
FROM (SELECT DISTINCT province, day FROM u) d
JOIN u ON u.province = d.province AND u.day BETWEEN d.day - 29 AND d.day
GROUP BY d.province, d.day
"""
