"""IP geolocation jobs against their DuckDB SQL, plus hand-built rules and hits."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from linesift.functions.ipv4 import ip_to_num
from linesift.functions.stamps import stamp_local
from linesift.operators.ranges import OverlappingRangesError, merge_ranges, prepare_ranges
from linesift.plans import geo, traffic
from tests.conftest import duck, rows_of, sql_rows

CASES = [
    ("parse_ip_rules", geo.parse_ip_rules, geo.PARSE_IP_RULES_SQL),
    ("malformed_rule_lines", geo.malformed_rule_lines, geo.MALFORMED_RULE_LINES_SQL),
    ("parse_access_log", geo.parse_access_log, geo.PARSE_ACCESS_LOG_SQL),
    ("encode_ipv4", geo.encode_ipv4, geo.ENCODE_IPV4_SQL),
    ("malformed_access_lines", geo.malformed_access_lines, geo.MALFORMED_ACCESS_LINES_SQL),
    ("ip_range_matches", geo.ip_range_matches, geo.IP_RANGE_MATCHES_SQL),
    ("ip_province_lookup", geo.ip_province_lookup, geo.IP_PROVINCE_LOOKUP_SQL),
    ("ip_rule_overlaps", geo.ip_rule_overlaps, geo.IP_RULE_OVERLAPS_SQL),
    ("province_hits_matched", geo.province_hits_matched, geo.PROVINCE_HITS_MATCHED_SQL),
    ("province_hits_sql_function", geo.province_hits_sql_function, geo.PROVINCE_HITS_SQL_FUNCTION_SQL),
    ("province_hits_top20", geo.province_hits_top20, geo.PROVINCE_HITS_TOP20_SQL),
    ("weighted_province_hits", geo.weighted_province_hits, geo.WEIGHTED_PROVINCE_HITS_SQL),
    ("top_hosts_per_province", geo.top_hosts_per_province, geo.TOP_HOSTS_PER_PROVINCE_SQL),
    ("distinct_ips_per_province", geo.distinct_ips_per_province, geo.DISTINCT_IPS_PER_PROVINCE_SQL),
    ("top_unmatched_ips", geo.top_unmatched_ips, geo.TOP_UNMATCHED_IPS_SQL),
    ("top_ips", geo.top_ips, geo.TOP_IPS_SQL),
    ("hits_per_rule", geo.hits_per_rule, geo.HITS_PER_RULE_SQL),
    ("rule_addresses_per_province", geo.rule_addresses_per_province, geo.RULE_ADDRESSES_PER_PROVINCE_SQL),
    ("city_hits", geo.city_hits, geo.CITY_HITS_SQL),
    ("isp_hits", geo.isp_hits, geo.ISP_HITS_SQL),
    ("hits_per_area_code", geo.hits_per_area_code, geo.HITS_PER_AREA_CODE_SQL),
    ("compact_ip_rules", geo.compact_ip_rules, geo.COMPACT_IP_RULES_SQL),
    ("hits_per_hour", traffic.hits_per_hour, traffic.HITS_PER_HOUR_SQL),
    ("province_hits_per_day", traffic.province_hits_per_day, traffic.PROVINCE_HITS_PER_DAY_SQL),
    ("late_access_lines_per_day", traffic.late_access_lines_per_day, traffic.LATE_ACCESS_LINES_PER_DAY_SQL),
    ("province_host_hits", traffic.province_host_hits, traffic.PROVINCE_HOST_HITS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, sf_dir, name, job, sql):
    assert rows_of(job(spark, sf_dir)) == sql_rows(duck(sf_dir), sql)


def test_approx_distinct_within_error(spark, sf_dir):
    approx = {r.province: r.approx_distinct_ips for r in geo.approx_distinct_ips_per_province(spark, sf_dir).collect()}
    exact = {r.province: r.distinct_ips for r in geo.distinct_ips_per_province(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_ip_fold(spark):
    df = spark.createDataFrame(
        [(s,) for s in ["1.0.1.0", "1.2.3", "1.2.3.256", "1.2.3.4.", "255.255.255.255", " 1.2.3.4", "1.2.3.4.5", "", "１.２.３.４", "::1", "1..2"]],
        "ip string",
    )
    got = [r[0] for r in df.select(ip_to_num(F.col("ip"))).collect()]
    assert got == [16777472, 66051, 16909056, 16909060, 4294967295, None, None, None, None, None, None]


# Made-up rule lines and addresses for the test, with a header, a duplicate,
# a backwards range, a short line and an empty line.
RULE_LINES = [
    "start|end|start_num|end_num|a|b|province",
    "1.0.1.0|1.0.3.255|16777472|16778239|x|x|North",
    "1.0.4.0|1.0.4.0|16778240|16778240|x|x|East",
    "1.0.255.0|1.1.0.255|16842496|16843007|x|x|North",
    "125.213.100.0|125.213.100.255|2111136768|2111137023|x|x|南",
    "1.0.4.0|1.0.4.0|16778240|16778240|x|x|East",
    "9|9|20|10|x|x|Backwards",
    "short|line|1|2",
    "",
]
HIT_IPS = ["1.0.1.0", "1.0.3.255", "1.0.4.0", "1.0.4.1", "1.1.0.0", "125.213.100.123", "0.0.0.0", "255.255.255.255"]


def _write(spark, folder, rules, ips):
    spark.createDataFrame([(i + 1, v) for i, v in enumerate(rules)], "line_no bigint, value string").write.parquet(
        f"{folder}/rule_lines.parquet"
    )
    spark.createDataFrame(
        [(i, f"0|{ip}|host{i % 2}|/index") for i, ip in enumerate(ips)] + [(99, "-"), (100, "0|1.2.3.4.5|h")],
        "line_id bigint, value string",
    ).write.parquet(f"{folder}/access_lines.parquet")


def test_hand_built_lookup(spark, tmp_path):
    folder = str(tmp_path)
    _write(spark, folder, RULE_LINES, HIT_IPS)
    lookup = {r.ip_num: r.province for r in geo.ip_province_lookup(spark, folder).collect()}
    assert lookup == {
        16777472: "North",
        16778239: "North",
        16778240: "East",
        16778241: "未知",
        16842752: "North",
        2111136891: "南",
        0: "未知",
        4294967295: "未知",
    }
    weighted = dict(geo.weighted_province_hits(spark, folder).collect())
    assert weighted == {"North": 9, "East": 3, "南": 3, "unknow": 9}
    matched = {r.province: r.counts for r in geo.province_hits_matched(spark, folder).collect()}
    assert matched == {"North": 3, "East": 1, "南": 1}
    assert sorted(r.line_no for r in geo.malformed_rule_lines(spark, folder).collect()) == [1, 8, 9]
    cities = {(r.province, r.city): r.counts for r in geo.city_hits(spark, folder).collect()}
    assert cities == {("North", None): 3, ("East", None): 1, ("南", None): 1, ("未知", None): 3}
    assert geo.ip_rule_overlaps(spark, folder).count() == 0


def test_overlapping_rules_fail_lookups_but_pair_up(spark, tmp_path):
    folder = str(tmp_path)
    _write(spark, folder, RULE_LINES + ["w|w|16777472|16777472|x|x|West"], HIT_IPS)
    with pytest.raises(OverlappingRangesError):
        geo.ip_province_lookup(spark, folder)
    with pytest.raises(OverlappingRangesError):
        geo.province_hits_sql_function(spark, folder)
    assert geo.ip_range_matches(spark, folder).count() == 6
    pairs = [tuple(r) for r in geo.ip_rule_overlaps(spark, folder).collect()]
    assert pairs == [(16777472, 16777472, "West", 16777472, 16778239, "North")]


def test_no_nested_loop_in_range_join(spark, sf_dir):
    plan = geo.ip_province_lookup(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_event_time_rejects_bad_stamps(spark):
    df = spark.createDataFrame(
        [("20260302000029381130487",), ("2026030200002",), ("20261302000029",), ("x0260302000029",), ("",), ("00000302000029",), ("20260302000060",)], "s string"
    )
    got = [r[0] for r in df.select(stamp_local(F.col("s")).cast("string")).collect()]
    assert got == ["2026-03-02 00:00:29", *[None] * 6]


def test_sql_function_handles_null_and_empty_rules(spark):
    rules = spark.createDataFrame(
        [(1, 10, 20, "A"), (2, 30, 30, "B")], "line_no bigint, start_num bigint, end_num bigint, province string"
    )
    geo.register_ip2province(spark, rules, name="ip2ProvinceTest")
    got = [r[0] for r in spark.sql(
        "SELECT ip2ProvinceTest(x) FROM VALUES (CAST(NULL AS BIGINT)), (9), (10), (20), (25), (30), (31) AS t(x)"
    ).collect()]
    assert got == [None, "未知", "A", "A", "未知", "B", "未知"]
    geo.register_ip2province(spark, rules.limit(0), name="ip2ProvinceEmpty")
    got = [r[0] for r in spark.sql("SELECT ip2ProvinceEmpty(x) FROM VALUES (CAST(NULL AS BIGINT)), (5) AS t(x)").collect()]
    assert got == [None, "未知"]


def test_reports_from_text_folders(spark, tmp_path):
    import uuid

    folder = str(tmp_path)
    _write(spark, folder, RULE_LINES, HIT_IPS)
    rules_txt, log_txt = f"{folder}/rules_txt", f"{folder}/log_txt"
    spark.read.parquet(f"{folder}/rule_lines.parquet").select("value").write.text(rules_txt)
    spark.read.parquet(f"{folder}/access_lines.parquet").select("value").write.text(log_txt)
    weighted = dict(geo.weighted_hits(rules_txt, log_txt, spark).collect())
    assert weighted == {"North": 9, "East": 3, "南": 3, "unknow": 9}
    url, props = f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    report = dict(geo.geo_report_to_jdbc(spark, rules_txt, log_txt, url, props).collect())
    assert report == {"North": 3, "East": 1, "南": 1, "未知": 3}
    assert dict(spark.read.jdbc(url, "access_log", properties=props).collect()) == report


def test_every_trailing_dot_is_dropped(spark):
    lines = spark.createDataFrame([(1, "s|1.2.3..|h"), (2, "s|...|h"), (3, "s|1..2|h")], "line_id bigint, value string")
    assert [r.ip_num for r in geo.encode_access(lines).orderBy("line_id").collect()] == [66051, None, None]


def test_more_rules_than_the_sql_function_takes(spark, sf_dir):
    few = geo.province_hits_sql_function(spark, sf_dir, max_rules=1)
    assert rows_of(few) == rows_of(geo.province_hits_sql_function(spark, sf_dir))


@pytest.mark.parametrize("top", [60, 1 << 26, 10**18 - 1000])
def test_merged_ranges_are_the_fewest(spark, top):
    rnd = random.Random(top)
    rows = []
    for i in range(250):
        start = rnd.randrange(top)
        rows.append((start, start + rnd.randrange(-1, max(3, top // 900)), None if i % 9 == 0 else rnd.choice("ab")))
    want = []
    for group in ("a", "b", None):
        runs = []
        for start, end in sorted((s, e) for s, e, g in rows if g == group and s <= e):
            if runs and start <= runs[-1][1] + 1:
                runs[-1][1] = max(runs[-1][1], end)
            else:
                runs.append([start, end])
        want += [(group, *run) for run in runs]
    assert rows_of(merge_ranges(_rules(spark, rows), ["province"])) == sorted(want, key=repr)


def _rules(spark, rows):
    return spark.createDataFrame(rows, "start_num bigint, end_num bigint, province string")


def test_overlaps_beyond_any_address_are_found(spark, tmp_path):
    # Made-up rules: the first two overlap far above what an address folds to, the third spans nearly everything below.
    numbers = [(100000000000, 100000000009, "A"), (100000000005, 100000000007, "B"), (5, 90000000000, "C")]
    lines = [(i, f"a|b|{s}|{e}|x|y|{p}|z") for i, (s, e, p) in enumerate(numbers)]
    spark.createDataFrame(lines, "line_no bigint, value string").write.parquet(str(tmp_path / "rule_lines.parquet"))
    pairs = [tuple(r) for r in geo.ip_rule_overlaps(spark, str(tmp_path)).collect()]
    assert pairs == [(*numbers[0], *numbers[1])]
    with pytest.raises(OverlappingRangesError):
        geo.rule_table(_rules(spark, numbers), disjoint=True)
    assert geo.rule_table(_rules(spark, numbers[1:]), disjoint=True).ranges == 1


def test_each_width_class_states_its_own_bin_rows(spark):
    # Made-up ranges: wide ones, a crowd of narrow ones and many of medium width.
    rows = [(i << 28, ((i + 1) << 28) - 1, "w") for i in range(10, 50)]
    rows += [(i * 4, i * 4 + 1, "n") for i in range(200)] + [(i << 12, (i << 12) + 3000, "m") for i in range(1, 30_000)]
    table = prepare_ranges(_rules(spark, rows), replication_budget=200_000)
    assert [part.rows for part in table.parts] == [part.bins.count() for part in table.parts]


def test_sql_function_with_touching_rules(spark):
    # Made-up rules: two touching ones of a province, one touching of another, a gap, one more.
    rules = _rules(spark, [(10, 19, "A"), (20, 29, "A"), (30, 30, "B"), (40, 49, "A")])
    assert rows_of(merge_ranges(rules, ["province"])) == [("A", 10, 29), ("A", 40, 49), ("B", 30, 30)]
    geo.register_ip2province(spark, rules, "province_of")
    asked = spark.createDataFrame([(n,) for n in (9, 10, 20, 29, 30, 31, 49, 50, None)], "n bigint")
    got = {r.n: r.p for r in asked.selectExpr("n", "province_of(n) AS p").collect()}
    miss = geo.MISS_LABEL
    assert got == {9: miss, 10: "A", 20: "A", 29: "A", 30: "B", 31: miss, 49: "A", 50: miss, None: None}


def test_event_times_do_not_depend_on_the_session_time_zone(spark, tmp_path):
    # Made-up log lines in the hour that New York skips, and one that landed late.
    lines = [("20260308023000000000000|1.2.3.4|h|", "2026-03-08 02:31:00Z"), ("20260308013000000000000|1.2.3.4|h|", "2026-03-08 03:00:00Z")]
    table = spark.createDataFrame(lines, "value string, at string").selectExpr("1L AS line_id", "value", "CAST(at AS TIMESTAMP) AS received_at")
    table.write.parquet(str(tmp_path / "access_lines.parquet"))
    found = []
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append([rows_of(job(spark, str(tmp_path))) for job in (traffic.hits_per_hour, traffic.late_access_lines_per_day)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    day = datetime.date(2026, 3, 8)
    assert found[0] == found[1] == [[(day, 1, 1), (day, 2, 1)], [(day, 2, 1, 0.5)]]
