"""IP geolocation: which province each hit comes from, and hit counts per province.

Rules are pipe-delimited lines; fields 2 and 3 are the first and last
address number of a range (inclusive) and field 6 is the province. Access
lines are pipe-delimited too, with the dotted IP address in field 1. A hit is
an access line whose address folds to a number (see ``ip_to_num``).

Identical rules count once. Lookups that give a hit one province require the
rules to be disjoint and fail otherwise; the pair listing
(``ip_range_matches``) and per-rule counts accept overlaps.

All point-in-range work goes through the binned range join in
``linesift.operators.ranges``: no nested loop, and the rule side is
broadcast only when its measured size fits. When it does not fit, counting
jobs first combine hits per address number, so the shuffle join sees each
address once however hot it is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.functions.ipv4 import ip_is_valid, ip_to_num, valid_ip_to_num
from linesift.functions.numbers import digits_only
from linesift.functions.policy import keep_parsed
from linesift.functions.splitting import has_fields, nth_field
from linesift.operators.ranges import (
    BinnedRanges,
    merge_ranges,
    overlapping_pairs,
    prepare_ranges,
    range_anti_join,
    range_join,
    range_lookup,
)
from linesift.operators.ranking import top_k, top_n_per_group
from linesift.session import checkpoint_root
from linesift.sources import jdbc
from linesift.sources.tables import id_columns, read_lines, read_table, table_path

# Province given to hits that no rule covers, as the geolocation reports write it.
MISS_LABEL = "未知"
# The weighted report spells its miss label differently.
WEIGHTED_MISS_LABEL = "unknow"
WEIGHT_PER_HIT = 3

#: Rules that the SQL function takes along to every task, some 200 MB.
FUNCTION_RULES = 10_000_000

RULE_KEY = ["start_num", "end_num", "province"]
# Range numbers have up to 18 digits, more than any address folds to.
RULE_NUM_MAX = 10**18 - 1


def _by_counts_then(key: str) -> list[Column]:
    return [F.desc("counts"), F.asc(key)]


# ---------------------------------------------------------------- parsing


def _rule_ok(value: Column) -> Column:
    return (
        has_fields(value, "|", 7)
        & digits_only(nth_field(value, "|", 2), 1, 18)
        & digits_only(nth_field(value, "|", 3), 1, 18)
    )


def parse_rules(lines: DataFrame, on_error: str = "skip") -> DataFrame:
    """Rule lines as ``line_no, start_num, end_num, province``; malformed lines skipped (or fail the job)."""
    v = F.col("value")
    return keep_parsed(lines, _rule_ok(v), on_error, "rule line").select(
        *id_columns(lines, "line_no"),
        nth_field(v, "|", 2).cast("long").alias("start_num"),
        nth_field(v, "|", 3).cast("long").alias("end_num"),
        nth_field(v, "|", 6).alias("province"),
    )


def malformed_rules(lines: DataFrame) -> DataFrame:
    """Rule lines that give no usable range, as stored."""
    return lines.where(~F.coalesce(_rule_ok(F.col("value")), F.lit(False))).select(*id_columns(lines, "line_no"), "value")


def distinct_rules(rules: DataFrame) -> DataFrame:
    """One row per distinct (start_num, end_num, province)."""
    return rules.select(*RULE_KEY).distinct()


def parse_access(lines: DataFrame) -> DataFrame:
    """``line_id, ip`` for access lines with at least two fields; ip exactly as written."""
    v = F.col("value")
    return lines.where(has_fields(v, "|", 2)).select(*id_columns(lines), nth_field(v, "|", 1).alias("ip"))


def encode_access(lines: DataFrame) -> DataFrame:
    """``line_id, ip, ip_num``; ip_num is NULL when the address does not fold. All trailing dots are dropped."""
    return parse_access(lines).withColumn("ip_num", ip_to_num(F.col("ip"), many_dots=True))


def _usable(value: Column) -> Column:
    return has_fields(value, "|", 2) & ip_is_valid(nth_field(value, "|", 1))


def malformed_access(lines: DataFrame) -> DataFrame:
    """Access lines with no usable address, as stored."""
    return lines.where(~F.coalesce(_usable(F.col("value")), F.lit(False))).select(*id_columns(lines), "value")


def parse_hits(lines: DataFrame, with_host: bool = False, on_error: str = "skip") -> DataFrame:
    """One row per line with a usable address: ``line_id, ip_num`` (and ``host``, field 2).

    Lines without one are skipped, or fail the job with ``on_error='fail'``.
    """
    v = F.col("value")
    cols = [*id_columns(lines, "line_id"), valid_ip_to_num(nth_field(v, "|", 1)).alias("ip_num")]
    if with_host:
        cols.append(F.when(has_fields(v, "|", 3), nth_field(v, "|", 2)).alias("host"))
    return keep_parsed(lines, _usable(v), on_error, "access line").select(*cols)


# ---------------------------------------------------------------- inputs


def _rule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "rule_lines")).select("line_no", "value")


def _access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines").select("line_id", "value")


def rule_table(rules: DataFrame, disjoint: bool) -> BinnedRanges:
    """Distinct rules cut into bins; with ``disjoint`` the rules are checked first."""
    return prepare_ranges(rules.select(*RULE_KEY), require_disjoint=disjoint, order=["province"], dedupe=True)


# ---------------------------------------------------------------- counting


def hits_by_province(
    hits: DataFrame, table: BinnedRanges, miss: str = MISS_LABEL, weight: int = 1
) -> DataFrame:
    """``province, counts``: the summed weight of hits per province, misses under ``miss``.

    With a broadcast rule table the lookup happens map-side and only one
    partial count per province and task is shuffled. Otherwise hits are first
    combined per address number (a partial aggregate absorbs hot addresses),
    and only distinct addresses meet the rules in the shuffle join.
    """
    counted = labelled_counts(hits, table, miss=miss)
    return counted.withColumn("counts", (F.col("counts") * weight).cast("long"))


def labelled_counts(hits: DataFrame, table: BinnedRanges, *by: str, miss: str = MISS_LABEL) -> DataFrame:
    """``counts`` of hits per province and the columns ``by``, looked up as ``hits_by_province`` describes."""
    if table.broadcast:
        labelled = range_lookup(hits.select("ip_num", *by), "ip_num", table, "province", miss)
        return labelled.groupBy(*by, "province").agg(F.count(F.lit(1)).alias("counts"))
    per_ip = hits.groupBy("ip_num", *by).agg(F.count(F.lit(1)).alias("_n"))
    labelled = range_lookup(per_ip, "ip_num", table, "province", miss)
    return labelled.groupBy(*by, "province").agg(F.sum("_n").cast("long").alias("counts"))


def _lookup_job(spark: SparkSession, data_dir: str) -> tuple[DataFrame, BinnedRanges]:
    table = rule_table(parse_rules(_rule_lines(spark, data_dir)), disjoint=True)
    return parse_hits(_access_lines(spark, data_dir)), table


# ---------------------------------------------------------------- jobs


def parse_ip_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule lines as numeric ranges with their province."""
    return parse_rules(_rule_lines(spark, data_dir))


def malformed_rule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule lines that do not give a usable range."""
    return malformed_rules(_rule_lines(spark, data_dir))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address field of every access line."""
    return parse_access(_access_lines(spark, data_dir))


def encode_ipv4(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address field with its numeric form."""
    return encode_access(_access_lines(spark, data_dir))


def malformed_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access lines that carry no usable IPv4 address."""
    return malformed_access(_access_lines(spark, data_dir))


def ip_range_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (hit, covering rule) pair; overlapping rules give a hit several rows."""
    table = rule_table(parse_rules(_rule_lines(spark, data_dir)), disjoint=False)
    hits = parse_hits(_access_lines(spark, data_dir))
    return range_join(hits, "ip_num", table).select("line_id", "ip_num", *RULE_KEY)


def ip_province_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit with exactly one province, or the miss label."""
    hits, table = _lookup_job(spark, data_dir)
    return range_lookup(hits, "ip_num", table, "province", MISS_LABEL)


def ip_rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unordered pair of distinct rules sharing an address, once."""
    rules = distinct_rules(parse_rules(_rule_lines(spark, data_dir)))
    table = prepare_ranges(rules, domain=(0, RULE_NUM_MAX))
    pairs = overlapping_pairs(rules, table, RULE_KEY)
    return pairs.select(
        F.col("a_start_num").alias("a_start"),
        F.col("a_end_num").alias("a_end"),
        "a_province",
        F.col("b_start_num").alias("b_start"),
        F.col("b_end_num").alias("b_end"),
        "b_province",
    )


def province_hits_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per province through a SQL join of hits to every covering rule; misses dropped.

    The SQL joins on the bin as well as on the range, so it plans as a hash
    join rather than a nested loop.
    """
    table = rule_table(parse_rules(_rule_lines(spark, data_dir)), disjoint=False)
    parse_hits(_access_lines(spark, data_dir)).createOrReplaceTempView("v_hits")
    matches = []
    for i, part in enumerate(table.parts):
        part.bins.createOrReplaceTempView(f"v_rule_bins_{i}")
        hint = f"/*+ BROADCAST(r{i}) */" if part.broadcast else ""
        matches.append(
            f"""SELECT {hint} r{i}.province
                FROM v_hits h JOIN v_rule_bins_{i} r{i}
                  ON shiftright(h.ip_num, {part.bits}) = r{i}._bin
                 AND h.ip_num BETWEEN r{i}.start_num AND r{i}.end_num"""
        )
    return spark.sql(
        f"""
        SELECT province, counts,
               CAST(row_number() OVER (ORDER BY counts DESC, province) AS INT) AS rank
        FROM (
          SELECT province, count(*) AS counts
          FROM ({" UNION ALL ".join(matches)})
          GROUP BY province
        )
        """
    )


def register_ip2province(
    spark: SparkSession,
    rules: DataFrame,
    name: str = "ip2Province",
    miss: str = MISS_LABEL,
    max_rules: int = FUNCTION_RULES,
) -> bool:
    """Register SQL function ``name(BIGINT) -> STRING`` mapping an address number to its province.

    The rules are sorted by start and broadcast as arrays of numbers, about 20
    bytes each; every Arrow batch is looked up with one vectorised binary
    search. Returns False, with nothing registered, for more than ``max_rules``
    rules: those are for a join (see ``hits_by_province``).
    """
    valid = distinct_rules(rules).where(F.col("start_num") <= F.col("end_num"))
    if prepare_ranges(valid, domain=(0, RULE_NUM_MAX), require_disjoint=True, order=["province"]).ranges > max_rules:
        return False
    pdf = valid.toPandas().sort_values("start_num")
    codes, names = pd.factorize(pdf["province"])
    starts, ends = (pdf[c].to_numpy(dtype=np.int64) for c in ("start_num", "end_num"))
    # The last label is the one for misses.
    labels = np.array([*names, miss], dtype=object)
    shared = spark.sparkContext.broadcast((starts, ends, codes.astype(np.int32), labels))

    @F.pandas_udf("string")
    def ip2province(ip: pd.Series) -> pd.Series:
        s, e, code, label = shared.value
        values = ip.fillna(-1).astype(np.int64).to_numpy()
        place = np.searchsorted(s, values, side="right") - 1
        found = np.full(len(values), len(label) - 1)
        covered = place >= 0
        covered[covered] = values[covered] <= e[place[covered]]
        found[covered] = code[place[covered]]
        return pd.Series(label[found], dtype=object).where(ip.notna().to_numpy(), None)

    spark.udf.register(name, ip2province)
    return True


def province_hits_sql_function(spark: SparkSession, data_dir: str, max_rules: int = FUNCTION_RULES) -> DataFrame:
    """Hits per province in SQL through the registered function ``ip2Province``.

    The SQL first combines hits per address number, so the function runs once
    per distinct address rather than once per hit. More than ``max_rules`` rules
    are joined to the hits instead, with the same result.
    """
    rules = parse_rules(_rule_lines(spark, data_dir))
    hits = parse_hits(_access_lines(spark, data_dir)).select("ip_num")
    if register_ip2province(spark, rules, max_rules=max_rules):
        hits.createOrReplaceTempView("v_log")
        counts = spark.sql(
            """
            SELECT ip2Province(ip_num) AS province, CAST(sum(n) AS BIGINT) AS counts
            FROM (SELECT ip_num, count(*) AS n FROM v_log GROUP BY ip_num)
            GROUP BY ip2Province(ip_num)
            """
        )
    else:
        counts = hits_by_province(hits, rule_table(rules, disjoint=True))
    counts.createOrReplaceTempView("v_province_counts")
    return spark.sql(
        """
        SELECT province, counts, CAST(row_number() OVER (ORDER BY counts DESC, province) AS INT) AS rank
        FROM v_province_counts
        """
    )


def province_hits_top20(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` provinces with the most hits, misses included."""
    hits, table = _lookup_job(spark, data_dir)
    return top_k(hits_by_province(hits, table), _by_counts_then("province"), k)


def weighted_hits(rule_path: str, log_path: str, spark: SparkSession, weight: int = WEIGHT_PER_HIT) -> DataFrame:
    """Province totals where every hit adds ``weight``; misses under the weighted report's label."""
    rules = parse_rules(read_lines(spark, rule_path))
    table = rule_table(rules, disjoint=True)
    return hits_by_province(parse_hits(read_lines(spark, log_path)), table, WEIGHTED_MISS_LABEL, weight)


def weighted_province_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted province totals over the rule and access tables of ``data_dir``."""
    base = data_dir.rstrip("/")
    return weighted_hits(f"{base}/rule_lines.parquet", f"{base}/access_lines.parquet", spark)


def top_hosts_per_province(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` hosts with the most hits in every province."""
    table = rule_table(parse_rules(_rule_lines(spark, data_dir)), disjoint=True)
    v = F.col("value")
    hits = (
        _access_lines(spark, data_dir)
        .where(_usable(v) & has_fields(v, "|", 3))
        .select(valid_ip_to_num(nth_field(v, "|", 1)).alias("ip_num"), nth_field(v, "|", 2).alias("host"))
    )
    if table.broadcast:
        labelled = range_lookup(hits, "ip_num", table, "province", MISS_LABEL)
        counts = labelled.groupBy("province", "host").agg(F.count(F.lit(1)).alias("counts"))
    else:
        per = hits.groupBy("ip_num", "host").agg(F.count(F.lit(1)).alias("_n"))
        labelled = range_lookup(per, "ip_num", table, "province", MISS_LABEL)
        counts = labelled.groupBy("province", "host").agg(F.sum("_n").cast("long").alias("counts"))
    return top_n_per_group(counts, ["province"], _by_counts_then("host"), n).select(
        "province", "host", "counts", "rank"
    )


def distinct_ips_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct address numbers per province.

    Hits are combined per address number first; each distinct address then
    carries its hit count, so the distinct count is a plain row count.
    """
    hits, table = _lookup_job(spark, data_dir)
    per_ip = hits.groupBy("ip_num").agg(F.count(F.lit(1)).alias("_n"))
    labelled = range_lookup(per_ip, "ip_num", table, "province", MISS_LABEL)
    return labelled.groupBy("province").agg(
        F.count(F.lit(1)).alias("distinct_ips"), F.sum("_n").cast("long").alias("counts")
    )


def approx_distinct_ips_per_province(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct address numbers per province, estimated with HyperLogLog++ at relative error ``rsd``.

    The sketch is a fixed-size partial aggregate, so memory per province does
    not grow with the number of addresses.
    """
    hits, table = _lookup_job(spark, data_dir)
    labelled = range_lookup(hits.select("ip_num"), "ip_num", table, "province", MISS_LABEL)
    return labelled.groupBy("province").agg(
        F.approx_count_distinct("ip_num", rsd=rsd).cast("long").alias("approx_distinct_ips")
    )


def top_unmatched_ips(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` address numbers with the most hits that no rule covers.

    Matched hits are dropped map-side by the anti join before anything is counted.
    """
    table = rule_table(parse_rules(_rule_lines(spark, data_dir)), disjoint=False)
    hits = parse_hits(_access_lines(spark, data_dir)).select("ip_num")
    if table.broadcast:
        misses = range_anti_join(hits, "ip_num", table)
        counts = misses.groupBy("ip_num").agg(F.count(F.lit(1)).alias("counts"))
    else:
        per_ip = hits.groupBy("ip_num").agg(F.count(F.lit(1)).alias("counts"))
        counts = range_anti_join(per_ip, "ip_num", table)
    return top_k(counts, _by_counts_then("ip_num"), k).select("ip_num", "counts", "rank")


def top_ips(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` address numbers with the most hits, with their province.

    Only the ``k`` winners are looked up, after the top-k.
    """
    hits, table = _lookup_job(spark, data_dir)
    counts = hits.groupBy("ip_num").agg(F.count(F.lit(1)).alias("counts"))
    best = top_k(counts, _by_counts_then("ip_num"), k)
    return range_lookup(best, "ip_num", table, "province", MISS_LABEL).select("ip_num", "province", "counts", "rank")


def hits_per_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per distinct rule (start <= end), zero for rules no hit reaches."""
    rules = distinct_rules(parse_rules(_rule_lines(spark, data_dir))).where(F.col("start_num") <= F.col("end_num"))
    table = prepare_ranges(rules)
    hits = parse_hits(_access_lines(spark, data_dir)).select("ip_num")
    if not table.broadcast:
        hits = hits.groupBy("ip_num").agg(F.count(F.lit(1)).alias("_n"))
    else:
        hits = hits.withColumn("_n", F.lit(1))
    matched = (
        range_join(hits, "ip_num", table)
        .groupBy(*[F.col(c).alias(f"m_{c}") for c in RULE_KEY])
        .agg(F.sum("_n").cast("long").alias("counts"))
    )
    cond = [F.col(c).eqNullSafe(F.col(f"m_{c}")) for c in RULE_KEY]
    return rules.join(matched, cond, "left").select(
        *RULE_KEY, F.coalesce(F.col("counts"), F.lit(0).cast("long")).alias("counts")
    )


def hits_by_rule_field(spark: SparkSession, data_dir: str, index: int, column: str) -> DataFrame:
    """Hits per (province, rule field ``index``) as ``province, <column>, counts``.

    The field is NULL for rules shorter than ``index + 1`` fields. Rules equal
    in range, province and that field count once and must be disjoint; hits
    no rule covers count under the miss label with a NULL field.
    """
    v = F.col("value")
    rules = keep_parsed(_rule_lines(spark, data_dir), _rule_ok(v), "skip", "rule line").select(
        nth_field(v, "|", 2).cast("long").alias("start_num"),
        nth_field(v, "|", 3).cast("long").alias("end_num"),
        nth_field(v, "|", 6).alias("province"),
        F.when(has_fields(v, "|", index + 1), nth_field(v, "|", index)).alias(column),
    )
    located = rules.withColumn("_loc", F.struct("province", column))
    table = prepare_ranges(located, require_disjoint=True, order=["province", column], dedupe=True)
    miss = F.struct(F.lit(MISS_LABEL).alias("province"), F.lit(None).cast("string").alias(column))
    hits = parse_hits(_access_lines(spark, data_dir)).select("ip_num")
    if table.broadcast:
        labelled = range_lookup(hits, "ip_num", table, "_loc", miss).withColumn("_n", F.lit(1))
    else:
        per_ip = hits.groupBy("ip_num").agg(F.count(F.lit(1)).alias("_n"))
        labelled = range_lookup(per_ip, "ip_num", table, "_loc", miss)
    return labelled.groupBy(F.col("_loc.province").alias("province"), F.col(f"_loc.{column}").alias(column)).agg(
        F.sum("_n").cast("long").alias("counts")
    )


def city_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per (province, city); the city is rule field 7, NULL for rules shorter than 8 fields."""
    return hits_by_rule_field(spark, data_dir, 7, "city")


def isp_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per (province, ISP); the ISP is rule field 9, NULL for rules shorter than 10 fields."""
    return hits_by_rule_field(spark, data_dir, 9, "isp")


def hits_per_area_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per telephone area code (rule field 10), ``''`` for rules without one; misses under the miss label."""
    v = F.col("value")
    rules = keep_parsed(_rule_lines(spark, data_dir), _rule_ok(v), "skip", "rule line").select(
        nth_field(v, "|", 2).cast("long").alias("start_num"),
        nth_field(v, "|", 3).cast("long").alias("end_num"),
        F.when(has_fields(v, "|", 11), nth_field(v, "|", 10)).otherwise("").alias("province"),
    )
    hits = encode_access(_access_lines(spark, data_dir)).where(F.col("ip_num").isNotNull())
    return labelled_counts(hits, rule_table(rules, disjoint=True)).withColumnRenamed("province", "area_code")


def compact_ip_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest ranges per province that cover the same numbers as the rules."""
    return merge_ranges(parse_rules(_rule_lines(spark, data_dir)), ["province"])


def rule_addresses_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: number of distinct rules and addresses they span (overlaps not merged)."""
    rules = distinct_rules(parse_rules(_rule_lines(spark, data_dir))).where(F.col("start_num") <= F.col("end_num"))
    return rules.groupBy("province").agg(
        F.count(F.lit(1)).alias("rules"),
        F.sum(F.col("end_num") - F.col("start_num") + 1).cast("long").alias("addresses"),
    )


def geo_report_to_jdbc(
    spark: SparkSession,
    rule_path: str,
    log_path: str,
    url: str,
    properties: dict[str, str],
    table: str = "access_log",
) -> DataFrame:
    """Geolocate raw log lines with raw rule lines and append hits per province to ``table``.

    Malformed rule and log lines are skipped, overlapping rules fail the job
    before anything is written, and rows are appended by position, so a
    rerun appends them again. Returns the rows that were appended.
    """
    rules = parse_rules(read_lines(spark, rule_path))
    ranges = rule_table(rules, disjoint=True)
    checkpoint_root(spark)
    # Stored, so that the rows returned are those written and the job runs once.
    report = hits_by_province(parse_hits(read_lines(spark, log_path)), ranges).select("province", "counts").checkpoint()
    jdbc.append_by_position(spark, report, url, table, properties)
    return report



# DuckDB SQL for the jobs above, over views named like the tables.
RULES_SQL = r"""
WITH s AS (
  SELECT line_no, value,
         CASE WHEN value <> '' AND rtrim(value, '|') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, '|'), '|') END AS f
  FROM rule_lines
)
SELECT line_no, TRY_CAST(f[3] AS BIGINT) AS start_num, TRY_CAST(f[4] AS BIGINT) AS end_num, f[7] AS province
FROM s
WHERE len(f) >= 7 AND regexp_full_match(f[3], '[0-9]{1,18}') AND regexp_full_match(f[4], '[0-9]{1,18}')
"""

PARSE_IP_RULES_SQL = RULES_SQL

MALFORMED_RULE_LINES_SQL = f"""
SELECT line_no, value FROM rule_lines WHERE line_no NOT IN (SELECT line_no FROM ({RULES_SQL}))
"""

DISTINCT_RULES_SQL = f"SELECT DISTINCT start_num, end_num, province FROM ({RULES_SQL})"

_ACCESS_SQL = r"""
WITH s AS (
  SELECT line_id, value,
         CASE WHEN value <> '' AND rtrim(value, '|') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, '|'), '|') END AS f
  FROM access_lines
)
SELECT line_id, value, f[2] AS ip, f[3] AS host, len(f) AS nf,
       CASE WHEN regexp_full_match(f[2], '[0-9]{1,3}(\.[0-9]{1,3}){0,3}DOTS')
            THEN list_reduce(list_transform(string_split(rtrim(f[2], '.'), '.'), lambda x: x::BIGINT),
                             lambda a, b: (a << 8) | b)
       END AS ip_num
FROM s WHERE len(f) >= 2
"""
ACCESS_SQL = _ACCESS_SQL.replace("DOTS", r"\.?")
#: Accepts addresses with any number of trailing dots.
ACCESS_MANY_DOTS_SQL = _ACCESS_SQL.replace("DOTS", r"\.*")

PARSE_ACCESS_LOG_SQL = f"SELECT line_id, ip FROM ({ACCESS_SQL})"

ENCODE_IPV4_SQL = f"SELECT line_id, ip, ip_num FROM ({ACCESS_MANY_DOTS_SQL})"

HITS_PER_AREA_CODE_SQL = f"""
WITH r AS (
  SELECT DISTINCT r.start_num, r.end_num, CASE WHEN len(string_split(rtrim(l.value, '|'), '|')) >= 11
                                          THEN string_split(l.value, '|')[11] ELSE '' END AS area_code
  FROM ({RULES_SQL}) r JOIN rule_lines l USING (line_no)
)
SELECT coalesce(r.area_code, '未知') AS area_code, count(*)::BIGINT AS counts
FROM ({ACCESS_MANY_DOTS_SQL}) h LEFT JOIN r ON h.ip_num BETWEEN r.start_num AND r.end_num
WHERE h.ip_num IS NOT NULL GROUP BY 1
"""

COMPACT_IP_RULES_SQL = f"""
WITH marked AS (
  SELECT *, start_num > 1 + coalesce(max(end_num) OVER (
              PARTITION BY province ORDER BY start_num, end_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -2) AS anew
  FROM ({RULES_SQL}) WHERE start_num <= end_num
), runs AS (
  SELECT *, sum(anew::INT) OVER (PARTITION BY province ORDER BY start_num, end_num ROWS UNBOUNDED PRECEDING) AS run FROM marked
)
SELECT province, min(start_num) AS start_num, max(end_num) AS end_num FROM runs GROUP BY province, run
"""

HITS_SQL = f"SELECT line_id, ip_num, host, nf FROM ({ACCESS_SQL}) WHERE ip_num IS NOT NULL"

MALFORMED_ACCESS_LINES_SQL = r"""
SELECT line_id, value FROM access_lines
WHERE value IS NULL OR NOT coalesce(
  len(CASE WHEN value <> '' AND rtrim(value, '|') = '' THEN []::VARCHAR[]
           ELSE string_split(rtrim(value, '|'), '|') END) >= 2
  AND regexp_full_match(string_split(value, '|')[2], '[0-9]{1,3}(\.[0-9]{1,3}){0,3}\.?'), false)
"""

LOOKUP_SQL = f"""
SELECT h.line_id, h.ip_num, h.host, h.nf, coalesce(r.province, '未知') AS province
FROM ({HITS_SQL}) h LEFT JOIN ({DISTINCT_RULES_SQL}) r ON h.ip_num BETWEEN r.start_num AND r.end_num
"""

IP_PROVINCE_LOOKUP_SQL = f"SELECT line_id, ip_num, province FROM ({LOOKUP_SQL})"

IP_RANGE_MATCHES_SQL = f"""
SELECT h.line_id, h.ip_num, r.start_num, r.end_num, r.province
FROM ({HITS_SQL}) h JOIN ({DISTINCT_RULES_SQL}) r ON h.ip_num BETWEEN r.start_num AND r.end_num
"""

IP_RULE_OVERLAPS_SQL = f"""
WITH r AS ({DISTINCT_RULES_SQL} )
SELECT a.start_num AS a_start, a.end_num AS a_end, a.province AS a_province,
       b.start_num AS b_start, b.end_num AS b_end, b.province AS b_province
FROM r a JOIN r b
  ON a.start_num <= b.end_num AND b.start_num <= a.end_num
 AND (a.start_num, a.end_num, a.province) < (b.start_num, b.end_num, b.province)
WHERE a.start_num <= a.end_num AND b.start_num <= b.end_num
"""

PROVINCE_COUNTS_SQL = f"SELECT province, count(*)::BIGINT AS counts FROM ({LOOKUP_SQL}) GROUP BY province"

PROVINCE_HITS_MATCHED_SQL = f"""
SELECT province, counts, row_number() OVER (ORDER BY counts DESC, province)::INTEGER AS rank
FROM (SELECT province, count(*)::BIGINT AS counts FROM ({IP_RANGE_MATCHES_SQL}) GROUP BY province)
"""

PROVINCE_HITS_SQL_FUNCTION_SQL = f"""
SELECT province, counts, row_number() OVER (ORDER BY counts DESC, province)::INTEGER AS rank
FROM ({PROVINCE_COUNTS_SQL})
"""

PROVINCE_HITS_TOP20_SQL = f"SELECT * FROM ({PROVINCE_HITS_SQL_FUNCTION_SQL}) WHERE rank <= 20"

WEIGHTED_PROVINCE_HITS_SQL = f"""
SELECT CASE WHEN province = '未知' AND NOT matched THEN 'unknow' ELSE province END AS province,
       (3 * count(*))::BIGINT AS counts
FROM (SELECT h.ip_num, r.province IS NOT NULL AS matched, coalesce(r.province, '未知') AS province
      FROM ({HITS_SQL}) h LEFT JOIN ({DISTINCT_RULES_SQL}) r ON h.ip_num BETWEEN r.start_num AND r.end_num)
GROUP BY 1
"""

GEO_REPORT_TO_JDBC_SQL = PROVINCE_COUNTS_SQL

TOP_HOSTS_PER_PROVINCE_SQL = f"""
SELECT province, host, counts, rank FROM (
  SELECT province, host, counts,
         row_number() OVER (PARTITION BY province ORDER BY counts DESC, host)::INTEGER AS rank
  FROM (SELECT province, host, count(*)::BIGINT AS counts FROM ({LOOKUP_SQL}) WHERE nf >= 3 GROUP BY 1, 2)
) WHERE rank <= 3
"""

DISTINCT_IPS_PER_PROVINCE_SQL = f"""
SELECT province, count(DISTINCT ip_num)::BIGINT AS distinct_ips, count(*)::BIGINT AS counts
FROM ({LOOKUP_SQL}) GROUP BY province
"""

TOP_UNMATCHED_IPS_SQL = f"""
SELECT ip_num, counts, rank FROM (
  SELECT ip_num, counts, row_number() OVER (ORDER BY counts DESC, ip_num)::INTEGER AS rank
  FROM (SELECT h.ip_num, count(*)::BIGINT AS counts FROM ({HITS_SQL}) h
        WHERE NOT EXISTS (SELECT 1 FROM ({DISTINCT_RULES_SQL}) r WHERE h.ip_num BETWEEN r.start_num AND r.end_num)
        GROUP BY h.ip_num)
) WHERE rank <= 20
"""

TOP_IPS_SQL = f"""
SELECT ip_num, province, counts, rank FROM (
  SELECT ip_num, province, counts, row_number() OVER (ORDER BY counts DESC, ip_num)::INTEGER AS rank
  FROM (SELECT ip_num, province, count(*)::BIGINT AS counts FROM ({LOOKUP_SQL}) GROUP BY ip_num, province)
) WHERE rank <= 20
"""

HITS_PER_RULE_SQL = f"""
SELECT r.start_num, r.end_num, r.province, count(h.ip_num)::BIGINT AS counts
FROM ({DISTINCT_RULES_SQL}) r LEFT JOIN ({HITS_SQL}) h ON h.ip_num BETWEEN r.start_num AND r.end_num
WHERE r.start_num <= r.end_num
GROUP BY r.start_num, r.end_num, r.province
"""

RULE_ADDRESSES_PER_PROVINCE_SQL = f"""
SELECT province, count(*)::BIGINT AS rules, sum(end_num - start_num + 1)::BIGINT AS addresses
FROM ({DISTINCT_RULES_SQL}) WHERE start_num <= end_num GROUP BY province
"""

def _rule_field_hits_sql(index: int, column: str) -> str:
    return f"""
WITH s AS (
  SELECT CASE WHEN value <> '' AND rtrim(value, '|') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, '|'), '|') END AS f
  FROM rule_lines
), r AS (
  SELECT DISTINCT TRY_CAST(f[3] AS BIGINT) AS start_num, TRY_CAST(f[4] AS BIGINT) AS end_num, f[7] AS province,
         CASE WHEN len(f) >= {index + 1} THEN f[{index + 1}] END AS {column}
  FROM s
  WHERE len(f) >= 7 AND regexp_full_match(f[3], '[0-9]{{1,18}}') AND regexp_full_match(f[4], '[0-9]{{1,18}}')
)
SELECT coalesce(r.province, '未知') AS province, r.{column}, count(*)::BIGINT AS counts
FROM ({HITS_SQL}) h LEFT JOIN r ON h.ip_num BETWEEN r.start_num AND r.end_num
GROUP BY 1, 2
"""


CITY_HITS_SQL = _rule_field_hits_sql(7, "city")
ISP_HITS_SQL = _rule_field_hits_sql(9, "isp")
