"""Small helpers for working with callers' tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesift.session import checkpoint_root

#: Rows of a few numbers or short names that a broadcast may hold, some tens of megabytes.
BROADCAST_ROWS = 500_000
#: Rows of one key that may meet in a task.
CROWD = 100_000


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until ``df`` has no such column (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` written to the checkpoint folder and counted; marked for broadcast up to ``max_rows`` narrow rows."""
    checkpoint_root(df.sparkSession)
    saved = df.checkpoint()
    return F.broadcast(saved) if saved.count() <= max_rows else saved


def join_facts(rows: DataFrame, facts: DataFrame, key: str, held: str, crowd: int = CROWD) -> DataFrame:
    """``rows`` joined with the one row of ``facts`` that has their ``key``; ``held`` tells how many rows a key has.

    A key of more than ``crowd`` rows is broadcast, as such keys are few, so its
    rows stay where they are instead of meeting in one task. ``rows`` is read
    twice. Keys must not be null; ``held`` is dropped.
    """
    crowded = broadcast_if_small(facts.where(F.col(held) > crowd))
    others = rows.join(crowded.select(key), key, "left_anti").join(facts.where(F.col(held) <= crowd), key)
    return rows.join(crowded, key).unionByName(others).drop(held)
