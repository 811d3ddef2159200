"""Visits, shared audiences and the daily archive: against their DuckDB SQL, brute force and rows by hand."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from linesift.plans import requests
from tests.conftest import duck, rows_of, sql_rows

CASES = [
    ("visitor_sessions", requests.visitor_sessions, requests.VISITOR_SESSIONS_SQL),
    ("host_audience_overlap", requests.host_audience_overlap, requests.HOST_AUDIENCE_OVERLAP_SQL),
    ("access_log_daily_archive", requests.access_log_daily_archive, requests.ACCESS_LOG_DAILY_ARCHIVE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, sf_dir, name, job, sql):
    assert rows_of(job(spark, sf_dir)) == sql_rows(duck(sf_dir), sql)


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string")


def test_visits_end_after_the_gap(spark):
    # Made-up requests around midnight: 1800 seconds apart still belong together, 1801 do not.
    times = [("20260301234500", "a"), ("20260302001500", "b"), ("20260302004501", "a"), ("20260302004501", ""), ("20260302011501", "a")]
    values = [f"{t}123|1.2.3|{h}|x" for t, h in times] + ["20260301234500|1.2.4.|", "20260230000000|1.2.4|a", "20260301|1.2.4|a"]
    got = rows_of(requests.split_visits(requests.parse_requests(_lines(spark, values), "host")))
    assert got == [
        (66051, datetime(2026, 3, 1, 23, 45), datetime(2026, 3, 2, 0, 15), 2, 2),
        (66051, datetime(2026, 3, 2, 0, 45, 1), datetime(2026, 3, 2, 1, 15, 1), 3, 1),
        (66052, datetime(2026, 3, 1, 23, 45), datetime(2026, 3, 1, 23, 45), 1, 0),
    ]


def test_visits_against_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.randrange(4), datetime(2026, 3, 1) + timedelta(seconds=rnd.randrange(400)), rnd.choice("ab")) for _ in range(150)]
    got = rows_of(requests.split_visits(spark.createDataFrame(rows, "ip_num long, event_time timestamp, host string"), gap_seconds=5))
    want = []
    for ip in range(4):
        run: list = []
        for _, at, host in [*sorted(r for r in rows if r[0] == ip), (ip, datetime.max, "")]:
            if run and at - run[-1][0] > timedelta(seconds=5):
                want.append((ip, run[0][0], run[-1][0], len(run), len({h for _, h in run})))
                run = []
            run.append((at, host))
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("pair_block", [1000, 3])
def test_audiences_against_brute_force(spark, pair_block):
    rnd = random.Random(8)
    # Address 0 uses every host, addresses from 40 on use one.
    uses = [(0, f"h{i}") for i in range(12)] + [(ip, f"h{rnd.randrange(12)}") for ip in range(1, 40) for _ in range(3)]
    uses += [(ip, "h1") for ip in range(40, 60)] + uses[:20]
    audience = defaultdict(set)
    for ip, host in uses:
        audience[host].add(ip)
    want = []
    for a, b in combinations(sorted(audience), 2):
        shared = len(audience[a] & audience[b])
        want.append((a, b, len(audience[a]), len(audience[b]), shared, shared / len(audience[a] | audience[b])))
    got = requests.shared_audiences(spark.createDataFrame(uses, "ip_num long, host string"), pair_block)
    assert rows_of(got) == sorted(want, key=repr)


def test_archive_takes_every_line_once(spark, tmp_path):
    # Made-up lines: copies, a late line of a known day, times at the calendar's ends and unusable ones.
    first = ["20260301120000|1.2.3.4|h||a|", "20260302120000|1.2.3.4..", "x|1.2.3.4|h", "", None, "00010101000000|1.2.3|h", "99991231235959|1|h|p|a|r|z"]
    late = ["20260301120000|5.6.7.8|h", "20260301120000|5.6.7|h|/", "-"]
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")

    def stored():
        # Python has no local time before year 1, so times are read as text.
        archive = requests.read_archive(spark, table).withColumn("event_time", F.col("event_time").cast("string"))
        return rows_of(archive), rows_of(spark.read.parquet(quarantine))

    lines = _lines(spark, first)
    requests.archive_requests(lines.union(lines), table, quarantine)
    before = stored()
    assert [(r[0], r[4:]) for r in before[0]] == [
        (0, ("h", "", "a", None)),
        (1, (None, None, None, None)),
        (5, ("h", None, None, None)),
        (6, ("h", "p", "a", "r")),
    ]
    assert before[1] == [(2, first[2]), (3, ""), (4, None)]
    requests.archive_requests(lines, table, quarantine)
    assert stored() == before
    every = _lines(spark, first + late)
    for _ in range(2):
        requests.archive_requests(every, table, quarantine)
        after = stored()
        assert sorted(r[0] for part in after for r in part) == list(range(10))
    assert requests.read_archive(spark, table).where("event_day = DATE'2026-03-01'").count() == 3
    requests.archive_requests(lines.limit(0), str(tmp_path / "none"), str(tmp_path / "nothing"))
    assert requests.read_archive(spark, str(tmp_path / "none")).count() == 0
