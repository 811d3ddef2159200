"""Field helpers agree with the JVM split convention on awkward lines."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linesift.functions.splitting import has_fields, nth_field, split_fields


def jvm_split(text: str, delimiter: str) -> list[str]:
    if text == "":
        return [""]
    parts = text.split(delimiter)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.text(alphabet="ab|/ ,\\t中", max_size=12), min_size=1, max_size=25))
def test_helpers_follow_the_jvm_split(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    for d in ["|", "/", " ", ","]:
        cols = [split_fields(F.col("value"), d).alias("arr")]
        cols += [has_fields(F.col("value"), d, n).alias(f"h{n}") for n in range(1, 5)]
        cols += [nth_field(F.col("value"), d, i).alias(f"f{i}") for i in range(4)]
        for row in df.select("i", *cols).collect():
            want = jvm_split(lines[row.i], d)
            assert row.arr == want
            for n in range(1, 5):
                assert row[f"h{n}"] == (len(want) >= n)
            for i in range(4):
                if i < len(want):
                    assert row[f"f{i}"] == want[i]
