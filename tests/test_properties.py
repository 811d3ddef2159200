"""Property and plan checks: the binned join equals a brute-force match, and plans stay distributed."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linesift.operators.ranges import OverlappingRangesError, overlapping_pairs, prepare_ranges, range_join, range_lookup
from linesift.operators.ranking import with_global_rank
from linesift.plans import geo, visits

ranges_st = st.lists(
    st.tuples(st.integers(0, 5000), st.integers(0, 3000), st.sampled_from(["a", "b", "c"])), min_size=0, max_size=12
)
points_st = st.lists(st.integers(0, 9000), min_size=0, max_size=30)


def _frames(spark, ranges, points):
    r = spark.createDataFrame(
        [(s, s + w, lab) for s, w, lab in ranges], "start_num bigint, end_num bigint, province string"
    ).distinct()
    p = spark.createDataFrame([(i, x) for i, x in enumerate(points)], "line_id bigint, ip_num bigint")
    return r, p


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ranges=ranges_st, points=points_st, bits=st.sampled_from([4, 8, 12, 16]))
def test_binned_join_equals_brute_force(spark, ranges, points, bits):
    r, p = _frames(spark, ranges, points)
    table = prepare_ranges(r, bits=bits)
    got = sorted(tuple(x) for x in range_join(p, "ip_num", table).select("line_id", "start_num", "end_num", "province").collect())
    distinct = {(s, s + w, lab) for s, w, lab in ranges}
    want = sorted((i, s, e, lab) for i, x in enumerate(points) for s, e, lab in distinct if s <= x <= e)
    assert got == want

    pairs = sorted(tuple(x) for x in overlapping_pairs(r, table, ["start_num", "end_num", "province"]).collect())
    rules = sorted(distinct)
    brute = sorted(
        (*a, *b) for i, a in enumerate(rules) for b in rules[i + 1 :] if a[0] <= b[1] and b[0] <= a[1]
    )
    assert pairs == brute

    if brute:
        with pytest.raises(OverlappingRangesError):
            prepare_ranges(r, bits=bits, require_disjoint=True, order=["province"])
    else:
        checked = prepare_ranges(r, bits=bits, require_disjoint=True, order=["province"])
        labelled = range_lookup(p, "ip_num", checked, "province", "miss")
        assert labelled.count() == len(points)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 4)), min_size=1, max_size=40))
def test_global_rank_is_a_dense_sort(spark, values):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(values)], "id bigint, g string, v int").repartition(3)
    ranked = with_global_rank(df, [F.desc("v"), F.asc("id")]).collect()
    order = sorted(ranked, key=lambda r: (-r.v, r.id))
    assert [r.rank for r in order] == list(range(1, len(values) + 1))
    grouped = with_global_rank(df, [F.desc("v"), F.asc("id")], group=["g"]).collect()
    for g in {r.g for r in grouped}:
        rows = sorted((r for r in grouped if r.g == g), key=lambda r: (-r.v, r.id))
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top3_per_subject_limits_before_the_shuffle(spark, sf_dir):
    plan = visits.subject_top3_teachers(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_geo_plans_have_no_nested_loop_or_python(spark, sf_dir):
    for job in (geo.ip_province_lookup, geo.ip_range_matches, geo.province_hits_matched, geo.hits_per_rule, geo.top_unmatched_ips):
        plan = _plan(job(spark, sf_dir))
        assert "NestedLoop" not in plan and "Cartesian" not in plan
        assert "EvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = _plan(geo.province_hits_top20(spark, sf_dir))
    assert "received_at" not in plan


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    wide=st.lists(st.tuples(st.integers(0, 40), st.integers(1, 3)), min_size=1, max_size=4),
    narrow=st.lists(st.integers(0, 4000), min_size=3, max_size=20),
    points=points_st,
)
def test_split_width_classes_match_brute_force(spark, wide, narrow, points):
    # Made-up ranges: a few very wide ones far apart and a crowd of one-address ones.
    ranges = {(w * 100_000_000, w * 100_000_000 + span * 70_000_000, "w") for w, span in wide}
    ranges |= {(5_000_000_000 + x, 5_000_000_000 + x, "n") for x in narrow}
    r = spark.createDataFrame(sorted(ranges), "start_num bigint, end_num bigint, province string")
    pts = list(points) + [5_000_000_000 + x for x in narrow[:3]] + [w * 100_000_000 + 5 for w, _ in wide]
    p = spark.createDataFrame([(i, x) for i, x in enumerate(pts)], "line_id bigint, ip_num bigint")
    table = prepare_ranges(r, replication_budget=200, max_crowd=1)
    want = sorted((i, s, e, lab) for i, x in enumerate(pts) for s, e, lab in ranges if s <= x <= e)
    got = sorted(tuple(x) for x in range_join(p, "ip_num", table).select("line_id", "start_num", "end_num", "province").collect())
    assert got == want
    brute_pairs = sorted(
        (*a, *b) for a in sorted(ranges) for b in sorted(ranges) if a < b and a[0] <= b[1] and b[0] <= a[1]
    )
    assert sorted(tuple(x) for x in overlapping_pairs(r, table, ["start_num", "end_num", "province"]).collect()) == brute_pairs
    if not brute_pairs:
        labelled = {row.line_id: row.province for row in range_lookup(p, "ip_num", table, "province", "miss").collect()}
        assert len(labelled) == len(pts)
        for i, x in enumerate(pts):
            hit = [lab for s, e, lab in ranges if s <= x <= e]
            assert labelled[i] == (hit[0] if hit else "miss")


def test_crowded_narrow_rules_with_wide_rules_split_in_two(spark):
    # Made-up rules: two very wide ranges and 500 one-address ranges packed together.
    rows = [(0, 3_000_000_000, "wide"), (3_500_000_000, 16_000_000_000, "wide2")]
    rows += [(3_100_000_000 + 3 * i, 3_100_000_000 + 3 * i, "n") for i in range(500)]
    r = spark.createDataFrame(rows, "start_num bigint, end_num bigint, province string")
    table = prepare_ranges(r, replication_budget=5000, require_disjoint=True)
    assert len(table.parts) == 2
    assert table.parts[0].bits < table.parts[1].bits


def test_range_edges(spark):
    # Made-up ranges: NULL bounds, a backwards range, one beyond the address domain, and touching ranges.
    r = spark.createDataFrame(
        [(None, 5, "nullstart"), (10, None, "nullend"), (9, 3, "backwards"), (2**40, 2**40 + 5, "beyond"),
         (100, 199, "a"), (200, 299, "b")],
        "start_num bigint, end_num bigint, province string",
    )
    table = prepare_ranges(r, require_disjoint=True, order=["province"])
    assert table.ranges == 2
    p = spark.createDataFrame([(1, 99), (2, 100), (3, 199), (4, 200), (5, 299), (6, 300), (7, None)], "line_id bigint, ip_num bigint")
    got = {row.line_id: row.province for row in range_lookup(p, "ip_num", table, "province", "miss").collect()}
    assert got == {1: "miss", 2: "a", 3: "a", 4: "b", 5: "b", 6: "miss", 7: "miss"}


def test_rank_with_null_group_and_ties(spark):
    df = spark.createDataFrame(
        [(None, 5, "x"), (None, 5, "y"), ("g", 1, "z"), ("g", 7, "w"), ("g", 7, "w")], "g string, v int, k string"
    )
    ranked = with_global_rank(df, [F.desc("v"), F.asc("k")], group=["g"]).collect()
    by_group = {}
    for row in ranked:
        by_group.setdefault(row.g, []).append((row.rank, row.v, row.k))
    assert sorted(by_group[None]) == [(1, 5, "x"), (2, 5, "y")]
    assert sorted(by_group["g"]) == [(1, 7, "w"), (2, 7, "w"), (3, 1, "z")]
