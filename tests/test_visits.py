"""Visit-log jobs against their DuckDB SQL, plus hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linesift.plans import visits
from linesift.sources.tables import read_lines
from tests.conftest import duck, rows_of, sql_rows

CASES = [
    ("parse_visit_log", visits.parse_visit_log, visits.PARSE_VISIT_LOG_SQL),
    ("malformed_visit_lines", visits.malformed_visit_lines, visits.MALFORMED_VISIT_LINES_SQL),
    ("subject_teacher_counts", visits.subject_teacher_counts, visits.SUBJECT_TEACHER_COUNTS_SQL),
    ("one_subject_teacher_counts", visits.one_subject_teacher_counts, visits.ONE_SUBJECT_TEACHER_COUNTS_SQL),
    ("distinct_subjects", visits.distinct_subjects, visits.DISTINCT_SUBJECTS_SQL),
    ("teacher_subject_spread", visits.teacher_subject_spread, visits.TEACHER_SUBJECT_SPREAD_SQL),
    ("top_teachers_overall", visits.top_teachers_overall, visits.TOP_TEACHERS_OVERALL_SQL),
    ("top_teachers_k", visits.top_teachers_k, visits.TOP_TEACHERS_K_SQL),
    ("subject_teacher_ranking", visits.subject_teacher_ranking, visits.SUBJECT_TEACHER_RANKING_SQL),
    ("subject_top3_teachers", visits.subject_top3_teachers, visits.SUBJECT_TOP3_TEACHERS_SQL),
    ("subject_top3_teachers_listed", visits.subject_top3_teachers_listed, visits.SUBJECT_TOP3_TEACHERS_LISTED_SQL),
    ("listed_subjects_top_teachers", visits.listed_subjects_top_teachers, visits.LISTED_SUBJECTS_TOP_TEACHERS_SQL),
    ("subject_visit_counts", visits.subject_visit_counts, visits.SUBJECT_VISIT_COUNTS_SQL),
    ("url_token_count", visits.url_token_count, visits.URL_TOKEN_COUNT_SQL),
    ("teacher_rank_changes", visits.teacher_rank_changes, visits.TEACHER_RANK_CHANGES_SQL),
    ("subject_teacher_share", visits.subject_teacher_share, visits.SUBJECT_TEACHER_SHARE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, sf_dir, name, job, sql):
    assert rows_of(job(spark, sf_dir)) == sql_rows(duck(sf_dir), sql)


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id bigint, value string")


def test_parse_edge_cases(spark):
    # Made-up visit lines for the test, including malformed ones.
    lines = _lines(
        spark,
        [
            "http://bigdata.x.test/ann",
            "http://bigdata.x.test/ann?from=ad&ch=1",
            "https://Bigdata.x.test/bo /course/7",
            "http:///x",
            "http://.x.test/cy",
            "http://go.x.test/",
            "http://go.x.test",
            "",
            "-",
            None,
        ],
    )
    parsed = {r["line_id"]: (r["scheme"], r["subject"], r["teacher"]) for r in visits.parse_visits(lines).collect()}
    assert parsed == {
        0: ("http:", "bigdata", "ann"),
        1: ("http:", "bigdata", "ann?from=ad&ch=1"),
        2: ("https:", "Bigdata", "bo "),
        3: ("http:", "", "x"),
        4: ("http:", "", "cy"),
    }
    bad = sorted(r["line_id"] for r in visits.malformed_visits(lines).collect())
    assert bad == [5, 6, 7, 8, 9]


def test_top3_cuts_ties_by_teacher(spark, tmp_path):
    # Made-up visits for the test: ties at the top-three cut and a teacher in two subjects.
    rows = (
        ["http://bigdata.e.test/ann"] * 4
        + ["http://bigdata.e.test/bo"] * 3
        + ["http://bigdata.e.test/cy"] * 2
        + ["http://bigdata.e.test/di"] * 2
        + ["http://javaee.e.test/ed"] * 5
        + ["http://javaee.e.test/ann"]
        + ["http://go.e.test/fay"]
    )
    folder = str(tmp_path / "t")
    _lines(spark, rows).write.parquet(f"{folder}/visit_lines.parquet")
    top = rows_of(visits.subject_top3_teachers(spark, folder))
    assert top == sorted(
        [
            ("bigdata", "ann", 4, 1),
            ("bigdata", "bo", 3, 2),
            ("bigdata", "cy", 2, 3),
            ("go", "fay", 1, 1),
            ("javaee", "ann", 1, 2),
            ("javaee", "ed", 5, 1),
        ],
        key=repr,
    )
    listed = rows_of(visits.listed_subjects_top_teachers(spark, folder))
    assert {r[0] for r in listed} == {"bigdata", "javaee"}
    ranking = visits.subject_teacher_ranking(spark, folder).orderBy("subject", "rank").collect()
    assert [(r.subject, r.teacher, r.rank) for r in ranking if r.subject == "bigdata"] == [
        ("bigdata", "ann", 1),
        ("bigdata", "bo", 2),
        ("bigdata", "cy", 3),
        ("bigdata", "di", 4),
    ]
    overall = visits.top_teachers_overall(spark, folder).orderBy("rank").collect()
    assert [(r.teacher, r.counts, r.rank) for r in overall][:2] == [("ann", 5, 1), ("ed", 5, 2)]


def test_heavy_teachers_are_the_exact_heavy_set(spark, sf_dir):
    got = {r.teacher: r.est_counts for r in visits.approx_heavy_teachers(spark, sf_dir).collect()}
    counts = visits.count_teacher(visits.parse_visit_log(spark, sf_dir))
    total = counts.agg(F.sum("counts")).first()[0]
    exact = {r.teacher: r.counts for r in counts.where(F.col("counts") >= 0.01 * total).collect()}
    assert got == exact


def test_strict_parsing_fails_on_a_malformed_line(spark):
    # Made-up visit lines for the test; the second one is malformed.
    lines = _lines(spark, ["http://bigdata.e.test/ann", "http://go.e.test/"])
    assert visits.parse_visits(lines).count() == 1
    with pytest.raises(Exception):
        visits.parse_visits(lines, on_error="fail").count()
    with pytest.raises(ValueError):
        visits.parse_visits(lines, on_error="ignore")


def test_plain_text_logs_parse_like_line_tables(spark, tmp_path):
    # Made-up visit lines for the test.
    lines = _lines(spark, ["http://bigdata.e.test/ann", "http://go.e.test/", "http://go.e.test/bo"])
    lines.select("value").write.text(str(tmp_path / "log"))
    text = read_lines(spark, str(tmp_path / "log"))
    assert rows_of(visits.parse_visits(text)) == rows_of(visits.parse_visits(lines).drop("line_id"))
    assert visits.malformed_visits(text).count() == 1


def test_rank_changes_need_the_day_before(spark, tmp_path):
    # Made-up visits: bo overtakes ann, ann misses the third day, and days change at midnight UTC.
    visits_made = [("ann", 2, "01T00:00"), ("bo", 1, "01T23:59"), ("bo", 2, "02T00:00"), ("ann", 1, "02T12:00"), ("bo", 1, "03T01:00"), ("ann", 1, "04T01:00")]
    rows = [(f"http://s.x/{who}", f"2026-03-{at}:00Z") for who, n, at in visits_made for _ in range(n)]
    table = spark.createDataFrame(rows, "value string, at string").selectExpr("1L AS line_id", "value", "CAST(at AS TIMESTAMP) AS received_at")
    table.write.parquet(str(tmp_path / "visit_lines.parquet"))
    got = visits.teacher_rank_changes(spark, str(tmp_path)).orderBy("day", "rank").collect()
    assert [(r.day.day, r.teacher, r.counts, r["rank"], r.previous_rank, r.change) for r in got] == [
        (1, "ann", 2, 1, None, None),
        (1, "bo", 1, 2, None, None),
        (2, "bo", 2, 1, 2, 1),
        (2, "ann", 1, 2, 1, -1),
        (3, "bo", 1, 1, 1, 0),
        (4, "ann", 1, 1, None, None),
    ]


def test_ranking_from_text_files(spark, sf_dir, tmp_path):
    read_lines(spark, f"{sf_dir}/visit_lines.parquet").select("value").write.text(str(tmp_path / "log"))
    got = visits.text_log_top_teachers(spark, str(tmp_path / "log"))
    assert rows_of(got) == sql_rows(duck(sf_dir), visits.SUBJECT_TOP3_TEACHERS_SQL)
