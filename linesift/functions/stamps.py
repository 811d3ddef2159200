"""Event stamps: fourteen digits ``yyyyMMddHHmmss`` that name a time in UTC, whatever follows them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLACES = [("", 1, 4), ("-", 5, 2), ("-", 7, 2), ("T", 9, 2), (":", 11, 2), (":", 13, 2)]


def _as_text(stamp: Column) -> Column:
    """The stamp as ISO text, NULL when it does not start with fourteen digits or lies before year 1."""
    parts = [x for mark, start, size in _PLACES for x in (F.lit(mark), F.substring(stamp, start, size))][1:]
    return F.when(stamp.rlike(r"^[0-9]{14}") & (stamp >= "0001"), F.concat(*parts))


def stamp_local(stamp: Column) -> Column:
    """The date and time as written (TIMESTAMP_NTZ), NULL if there is no such time."""
    return _as_text(stamp).try_cast("timestamp_ntz")


def stamp_instant(stamp: Column) -> Column:
    """The instant that the stamp names (TIMESTAMP), NULL if there is no such time; the session's zone plays no part."""
    return F.concat(_as_text(stamp), F.lit("Z")).try_cast("timestamp")
