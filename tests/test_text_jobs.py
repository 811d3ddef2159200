"""Word, score, user and profile jobs against their DuckDB SQL, plus edge cases."""

from __future__ import annotations

import pytest

from linesift.plans import scores, words
from tests.conftest import duck, rows_of, sql_rows


def test_scored_order_ranks_every_row(spark, sf_dir):
    got = scores.scored_user_order(spark, sf_dir).orderBy("rank").collect()
    expected = duck(sf_dir).sql(scores.SCORED_USER_ORDER_SQL + " ORDER BY rank").fetchall()
    assert [r.rank for r in got] == list(range(1, len(expected) + 1))
    # Rows equal in all three keys are interchangeable, so compare the keys in order.
    assert [(r.name, r.age, r.fv) for r in got] == [tuple(r[:3]) for r in expected]


def test_word_split_rules(spark):
    # Made-up text lines for the test.
    lines = spark.createDataFrame(
        [(1, "a b a"), (2, "a  b "), (3, " c"), (4, ""), (5, "  "), (6, "x\ty")], "line_id bigint, value string"
    )
    got = {(r.line_id, r.pos): r.token for r in words.tokens(lines).collect()}
    assert got == {
        (1, 0): "a", (1, 1): "b", (1, 2): "a",
        (2, 0): "a", (2, 1): "", (2, 2): "b",
        (3, 0): "", (3, 1): "c",
        (4, 0): "",
        (6, 0): "x\ty",
    }
    counts = dict(words.count_tokens(lines).collect())
    assert counts == {"a": 3, "b": 2, "c": 1, "": 3, "x\ty": 1}


def test_word_count_export_round_trip(spark, sf_dir, tmp_path):
    out = str(tmp_path / "counts")
    written = rows_of(words.word_count_text_export(spark, sf_dir, out))
    assert written == sql_rows(duck(sf_dir), words.WORD_COUNT_TEXT_EXPORT_SQL)
    with pytest.raises(Exception):
        words.word_count_text_export(spark, sf_dir, out)


def test_score_parsing_rejects_bad_numbers(spark):
    # Made-up score lines for the test, most of them malformed on purpose.
    lines = spark.createDataFrame(
        [(1, "ann 30 99"), (2, "bo 29.5 10"), (3, "cy NaN 1"), (4, "di  20 5"), (5, "ed 20"), (6, "fy 20 5 extra"),
         (7, "gu +20 -5 "), (8, "hu 20 99999999999")],
        "line_id bigint, value string",
    )
    got = {r.line_id: (r.name, r.age, r.fv) for r in scores.parse_scores(lines).collect()}
    assert got == {1: ("ann", 30, 99), 6: ("fy", 20, 5), 7: ("gu", 20, -5)}
