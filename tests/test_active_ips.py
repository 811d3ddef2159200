"""Estimated active addresses against exact counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from linesift.plans import active_ips, geo
from linesift.sources.tables import read_table
from tests.conftest import duck


def close(got, want) -> bool:
    return abs(got - want) <= 0.05 * want


def test_estimates_stay_close(spark, sf_dir, tmp_path):
    path = str(tmp_path / "summaries")
    got = {(r.province, r.day): tuple(r)[2:] for r in active_ips.active_ips_per_province(spark, sf_dir, path).collect()}
    want = {r[:2]: r[2:] for r in duck(sf_dir).sql(active_ips.ACTIVE_IPS_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(close(g, w) for key in want for g, w in zip(got[key], want[key], strict=True))

    # Any span is answered from what is stored, and storing the log again changes nothing.
    rules = geo.rule_table(geo.parse_rules(read_table(spark, sf_dir, "rule_lines")), disjoint=True)
    active_ips.store_daily_summaries(read_table(spark, sf_dir, "access_lines"), rules, path)
    last = max(day for _, day in want)
    span = active_ips.active_between(active_ips.read_summaries(spark, path), date(last.year, last.month, last.day - 6), last)
    for row in span.collect():
        if (row.province, last) in want:
            assert close(row.ips, want[row.province, last][1])


def test_spans_count_calendar_days(spark):
    # Made-up summaries of one address a day, with days missing in between.
    days = [(1, date(2026, 3, 1)), (2, date(2026, 3, 7)), (1, date(2026, 3, 8)), (3, date(2026, 3, 31))]
    rows = spark.createDataFrame(days, "ip long, day date").selectExpr("'A' AS province", "ip", "day")
    summaries = rows.groupBy("province", "day").agg(F.hll_sketch_agg("ip", F.lit(14)).alias("sketch"))
    got = active_ips.active_per_day(summaries).orderBy("day").collect()
    assert [tuple(r)[2:] for r in got] == [(1, 1, 1), (1, 2, 2), (1, 2, 2), (1, 1, 3)]
