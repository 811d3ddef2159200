"""Database reads and writes, file round trips, and streaming restarts."""

from __future__ import annotations

import uuid

import pytest

from linesift.plans import geo
from tests.conftest import rows_of

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _db():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true", dict(DERBY)


@pytest.fixture()
def people_db(spark):
    url, props = _db()
    # Made-up people rows for the test: a CJK name, a NULL age and an age past the filter.
    rows = [(1, "ann", 13), (2, "bo", 40), (3, "陈", 46), (4, "di", 47), (5, "ed", None), (6, None, 30)]
    spark.createDataFrame(rows, "id bigint, name string, age int").write.jdbc(url, "people", properties=props)
    return url, props


def test_geo_report_appends_by_position(spark, sf_dir):
    url, props = _db()
    spark.createDataFrame([], "region string, hits bigint").write.jdbc(url, "access_log", properties=props)
    base = sf_dir.rstrip("/")
    report = geo.geo_report_to_jdbc(spark, f"{base}/rule_lines.parquet", f"{base}/access_lines.parquet", url, props)
    expected = rows_of(report)
    table = spark.read.jdbc(url, "access_log", properties=props)
    assert table.columns == ["region", "hits"]
    assert rows_of(table) == expected
    geo.geo_report_to_jdbc(spark, f"{base}/rule_lines.parquet", f"{base}/access_lines.parquet", url, props)
    assert table.count() == 2 * len(expected)
