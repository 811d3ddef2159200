"""What a parser does with a malformed line: skip it, or fail the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLICIES = ("skip", "fail")


def keep_parsed(lines: DataFrame, ok: Column, on_error: str, what: str) -> DataFrame:
    """Rows where ``ok`` holds; with ``on_error='fail'`` any other row fails the job.

    The failing check is a filter condition, so Catalyst keeps it even when
    no output column depends on the failing field.
    """
    if on_error not in POLICIES:
        raise ValueError(f"on_error must be one of {POLICIES}")
    ok = F.coalesce(ok, F.lit(False))
    if on_error == "skip":
        return lines.where(ok)
    message = F.concat(F.lit(f"malformed {what}: "), F.coalesce(F.col("value"), F.lit("NULL")))
    return lines.where(F.assert_true(ok, message).isNull())
