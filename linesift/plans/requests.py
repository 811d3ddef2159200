"""Web requests over event time: visits, shared audiences and the daily archive.

A request is an access line whose field 0 starts with a stamp of a real UTC
time and whose field 1 is an address (see ``linesift.functions``; any number of
trailing dots is dropped). Fields 2 to 5 are host, path, agent and referrer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesift.functions.ipv4 import ip_is_valid, valid_ip_to_num
from linesift.functions.splitting import has_fields, nth_field
from linesift.functions.stamps import stamp_instant
from linesift.plans.geo import ACCESS_MANY_DOTS_SQL
from linesift.session import fresh_folder
from linesift.sources.tables import id_columns, read_table

TEXT_FIELDS = ["host", "path", "agent", "referrer"]
VISIT_GAP_SECONDS = 1800
#: Hosts of one address that are paired with each other in one go.
PAIR_BLOCK = 1_000


def _has_address(value: Column) -> Column:
    return F.coalesce(has_fields(value, "|", 2) & ip_is_valid(nth_field(value, "|", 1), many_dots=True), F.lit(False))


def _text_field(value: Column, name: str) -> Column:
    place = TEXT_FIELDS.index(name) + 2
    return F.when(has_fields(value, "|", place + 1), nth_field(value, "|", place)).alias(name)


def parse_requests(lines: DataFrame, *fields: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``line_id, event_time, ip_num`` and the text ``fields`` of every request; other lines are skipped.

    Columns of ``lines`` named in ``keep`` come along.

    Fields that a line does not reach are NULL; empty ones before a filled one are ''.
    """
    v = F.col("value")
    return (
        lines.where(_has_address(v))
        .select(
            *id_columns(lines),
            *keep,
            stamp_instant(nth_field(v, "|", 0)).alias("event_time"),
            valid_ip_to_num(nth_field(v, "|", 1)).alias("ip_num"),
            *[_text_field(v, name) for name in fields],
        )
        .where(F.col("event_time").isNotNull())
    )


def _access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines").select("line_id", "value")


# ---------------------------------------------------------------- visits


def split_visits(requests: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits of every address: ``ip_num, visit_start, visit_end, hits, hosts``.

    A visit ends where the next request comes more than ``gap_seconds`` later.
    Requests inside one slot of that length always belong together, so they are
    first combined per slot and host; what is ordered per address are its slots,
    whose number depends on the time covered and not on the requests.
    """
    second = F.unix_seconds("event_time")
    per_host = (
        requests.select("ip_num", "host", second.alias("at"))
        .groupBy("ip_num", F.floor(F.col("at") / gap_seconds).alias("slot"), "host")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
    )
    slots = per_host.groupBy("ip_num", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")
    )
    in_order = Window.partitionBy("ip_num").orderBy("slot")
    before = F.lag("last").over(in_order)
    begun = F.when(before.isNull() | (F.col("first") - before > gap_seconds), F.col("first"))
    placed = slots.withColumn("begun", begun).withColumn("visit", F.last("begun", ignorenulls=True).over(in_order))
    visits = placed.groupBy("ip_num", "visit").agg(F.max("last").alias("last"), F.sum("n").alias("hits"))
    used = (
        per_host.where("host != ''")
        .join(placed.select("ip_num", "slot", "visit"), ["ip_num", "slot"])
        .groupBy("ip_num", "visit")
        .agg(F.count_distinct("host").alias("hosts"))
    )
    return visits.join(used, ["ip_num", "visit"], "left").select(
        "ip_num",
        F.timestamp_seconds("visit").alias("visit_start"),
        F.timestamp_seconds("last").alias("visit_end"),
        "hits",
        F.coalesce("hosts", F.lit(0).cast("long")).alias("hosts"),
    )


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address's visits, with their length, hits and number of hosts."""
    return split_visits(parse_requests(_access_lines(spark, data_dir), "host"))


# ---------------------------------------------------------------- audiences


def shared_audiences(uses: DataFrame, pair_block: int = PAIR_BLOCK) -> DataFrame:
    """Host pairs with a common address: ``host_a, host_b, ips_a, ips_b, shared_ips, similarity``.

    ``uses`` has ``ip_num, host``; repeated rows change nothing. Addresses with
    the same set of hosts give the same pairs, so one of them stands for all and
    counts as many times. A set of very many hosts is dealt into blocks, and each
    two blocks are paired in a task of their own.
    """
    uses = uses.select("ip_num", "host").distinct()
    one, other = F.xxhash64("host"), F.xxhash64(F.lit(1), "host")
    sets = uses.groupBy("ip_num").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(one).alias("set_a"), F.bit_xor(other).alias("set_b")
    )
    alike = (
        sets.where("size > 1")
        .groupBy("size", "set_a", "set_b")
        .agg(F.min("ip_num").alias("ip_num"), F.count(F.lit(1)).alias("times"))
        .select("ip_num", "times", F.ceil(F.col("size") / pair_block).cast("int").alias("blocks"))
    )
    members = uses.join(alike, "ip_num").withColumn("block", F.pmod(F.hash("host"), "blocks"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = members.select("ip_num", "times", F.col("host").alias("host_a"), F.col("block").alias("i"), every_block.alias("j"))
    right = members.select("ip_num", F.col("host").alias("host_b"), F.col("block").alias("j"), every_block.alias("i"))
    shared = (
        left.join(right, ["ip_num", "i", "j"])
        .where("host_a < host_b")
        .groupBy("host_a", "host_b")
        .agg(F.sum("times").alias("shared_ips"))
    )
    audience = uses.groupBy("host").agg(F.count(F.lit(1)).alias("ips"))
    return (
        shared.join(audience.toDF("host_a", "ips_a"), "host_a")
        .join(audience.toDF("host_b", "ips_b"), "host_b")
        .select(
            "host_a",
            "host_b",
            "ips_a",
            "ips_b",
            "shared_ips",
            (F.col("shared_ips") / (F.col("ips_a") + F.col("ips_b") - F.col("shared_ips"))).alias("similarity"),
        )
    )


def host_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two hosts with a common address: their audiences and how many addresses use both."""
    v = F.col("value")
    hits = _access_lines(spark, data_dir).where(_has_address(v))
    uses = hits.select(valid_ip_to_num(nth_field(v, "|", 1)).alias("ip_num"), _text_field(v, "host")).where("host != ''")
    return shared_audiences(uses)


# ---------------------------------------------------------------- archive


ARCHIVE_COLUMNS = (
    "line_id bigint, event_time timestamp, ip_num bigint, host string, path string, agent string, referrer string, event_day date"
)


def _append_new(rows: DataFrame, path: str, schema: str, days: str | None = None) -> None:
    """Append the rows whose ``line_id`` the table at ``path`` lacks, each once; ``days`` names the column it is stored by."""
    spark = rows.sparkSession
    empty = spark.createDataFrame([], schema).write.mode("ignore")
    (empty.partitionBy(days) if days else empty).parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    if days:  # a value per calendar day
        day = F.col(days).cast("string")
        stored = stored.where(day.isin([r[0] for r in rows.select(day).distinct().collect()]))
    new = rows.join(stored.select("line_id"), "line_id", "left_anti").dropDuplicates(["line_id"])
    if days:
        new.hint("rebalance", days).write.mode("append").partitionBy(days).parquet(path)
    else:
        new.write.mode("append").parquet(path)


def archive_requests(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Add ``lines`` to the archive: requests to a table stored by event day, the others, as received, to a quarantine.

    Lines equal in ``line_id`` are copies of one line. Only lines that the two
    tables lack are appended, so a run may be repeated, or follow one that died
    half-way, and nothing is stored twice or lost. One run at a time may write.
    """
    # The day in UTC, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    usable = parse_requests(lines, *TEXT_FIELDS).withColumn("event_day", day)
    _append_new(usable, table_path, ARCHIVE_COLUMNS, days="event_day")
    v = F.col("value")
    timed = F.coalesce(stamp_instant(nth_field(v, "|", 0)).isNotNull(), F.lit(False))
    unusable = lines.where(~(_has_address(v) & timed)).select("line_id", "value")
    _append_new(unusable, quarantine_path, "line_id bigint, value string")


def read_archive(spark: SparkSession, table_path: str) -> DataFrame:
    """The archived requests; filters on ``event_day`` read only those days."""
    columns = ["line_id", "event_day", "event_time", "ip_num", *TEXT_FIELDS]
    return spark.read.schema(ARCHIVE_COLUMNS).parquet(table_path).select(*columns)


def access_log_daily_archive(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive the access lines under ``archive_dir`` (a new folder by default) and return the stored table."""
    base = archive_dir or fresh_folder(spark, "access-archive")
    archive_requests(_access_lines(spark, data_dir), f"{base}/requests", f"{base}/quarantine")
    return read_archive(spark, f"{base}/requests")


# DuckDB SQL for the jobs above, over views named like the tables.
REQUESTS_SQL = rf"""
SELECT line_id, ip_num, try_strptime(substr(value, 1, 14), '%Y%m%d%H%M%S') AS event_time, f[3] AS host,
       f[4] AS path, f[5] AS agent, f[6] AS referrer
FROM (SELECT *, string_split(rtrim(value, '|'), '|') AS f FROM ({ACCESS_MANY_DOTS_SQL}))
WHERE ip_num IS NOT NULL AND regexp_matches(value, '^[0-9]{{14}}')
  AND try_strptime(substr(value, 1, 14), '%Y%m%d%H%M%S') IS NOT NULL
"""

VISITOR_SESSIONS_SQL = f"""
WITH marked AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 1800 SECOND, true)::INT AS anew
  FROM ({REQUESTS_SQL}) WINDOW w AS (PARTITION BY ip_num ORDER BY event_time)
), runs AS (
  SELECT *, sum(anew) OVER (PARTITION BY ip_num ORDER BY event_time, anew DESC ROWS UNBOUNDED PRECEDING) AS run FROM marked
)
SELECT ip_num, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*)::BIGINT AS hits,
       count(DISTINCT host) FILTER (WHERE host <> '')::BIGINT AS hosts
FROM runs GROUP BY ip_num, run
"""

HOST_AUDIENCE_OVERLAP_SQL = f"""
WITH u AS (SELECT DISTINCT ip_num, host FROM ({ACCESS_MANY_DOTS_SQL}) WHERE ip_num IS NOT NULL AND nf >= 3 AND host <> ''),
     n AS (SELECT host, count(*)::BIGINT AS ips FROM u GROUP BY host)
SELECT *, shared_ips / (ips_a + ips_b - shared_ips) AS similarity FROM (
  SELECT a.host AS host_a, b.host AS host_b, any_value(na.ips) AS ips_a, any_value(nb.ips) AS ips_b, count(*)::BIGINT AS shared_ips
  FROM u a JOIN u b ON a.ip_num = b.ip_num AND a.host < b.host
  JOIN n na ON na.host = a.host JOIN n nb ON nb.host = b.host
  GROUP BY a.host, b.host
)
"""

ACCESS_LOG_DAILY_ARCHIVE_SQL = f"""
SELECT DISTINCT line_id, event_time::DATE AS event_day, event_time, ip_num, host, path, agent, referrer FROM ({REQUESTS_SQL})
"""
