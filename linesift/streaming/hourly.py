"""Hits per hour while access lines keep arriving, some late and some twice.

A hit belongs to the hour of its own stamp, and an hour stays open for a fixed
time by the clock of arrival. That clock alone decides what is late: neither the
cut of the batches nor a line whose stamp runs ahead closes an hour.

The stream's state holds line ids only, each until copies of the line are no
longer expected. Totals lie in the sink (see ``run_update_counts``); a batch reads
them and writes those of its own hours anew, and a replayed batch does it again
from what came before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.plans.requests import parse_requests
from linesift.streaming.counts import current_counts, run_update_counts

OPEN_HOURS = 48


def run_hourly_hits(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    open_hours: int = OPEN_HOURS,
    copies_within: str = "1 hour",
    available_now: bool = True,
    compact_every: int = 50,
) -> None:
    """Count the hits of a stream of access lines (``line_id, value, received_at``) per hour.

    A hit counts if it was received less than ``open_hours`` after its hour's
    end; later ones go to ``<sink>/late``, each once. Lines must come in order of
    arrival, or at most ``copies_within`` behind: so long is a line remembered to
    recognise its copies.
    """
    hits = (
        parse_requests(lines, keep=("received_at",))
        .withWatermark("received_at", copies_within)
        .dropDuplicatesWithinWatermark(["line_id"])
    )
    hour = F.floor(F.unix_seconds("event_time") / 3600) * 3600
    closes = F.timestamp_seconds(hour + (open_hours + 1) * 3600)
    in_time = F.col("received_at") < closes

    def per_hour_and_late(batch: DataFrame) -> DataFrame:
        """One row per hour for all its hits in time, and one for every late hit."""
        hour_start = F.when(in_time, F.timestamp_seconds(hour)).alias("hour_start")
        late = [F.when(~in_time, F.col(c)).alias(c) for c in hits.columns]
        return batch.groupBy(in_time.alias("in_time"), hour_start, *late).agg(F.count(F.lit(1)).alias("counts"))

    def totals(batch: DataFrame, batch_id: int) -> DataFrame:
        late = batch.where("NOT in_time").select(hits.columns)
        late.write.mode("overwrite").parquet(f"{sink}/late/batch={batch_id}")
        new = batch.where("in_time").select("hour_start", "counts")
        if batch_id < 0:
            return new
        known = current_counts(batch.sparkSession, sink, ["hour_start"], before=batch_id)
        added = new.join(known.withColumnRenamed("counts", "known"), "hour_start", "left")
        return added.select("hour_start", (F.col("counts") + F.coalesce("known", F.lit(0))).alias("counts"))

    run_update_counts(
        hits,
        sink,
        checkpoint,
        keys=["hour_start"],
        available_now=available_now,
        compact_every=compact_every,
        totals=totals,
        combine=per_hour_and_late,
    )


def hourly_hits(spark: SparkSession, sink: str) -> DataFrame:
    """The current ``hits`` of every ``hour_start``."""
    return current_counts(spark, sink, ["hour_start"]).withColumnRenamed("counts", "hits")


def late_hits(spark: SparkSession, sink: str) -> DataFrame:
    """The hits that came after their hour had closed."""
    return spark.read.parquet(f"{sink}/late").drop("batch")


HOURLY_HITS_SQL = r"""
WITH l AS (SELECT DISTINCT line_id, value, received_at::TIMESTAMP AS received_at FROM access_lines), s AS (
  SELECT received_at, date_trunc('hour', try_strptime(substr(value, 1, 14), '%Y%m%d%H%M%S')) AS hour_start
  FROM l WHERE regexp_matches(value, '^[0-9]{14}[^|]*\|[0-9]{1,3}(\.[0-9]{1,3}){0,3}\.*(\||$)')
)
SELECT hour_start, count(*)::BIGINT AS hits FROM s
WHERE hour_start IS NOT NULL AND received_at < hour_start + INTERVAL 49 HOUR GROUP BY hour_start
"""
