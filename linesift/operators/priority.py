"""Overlapping ranges made disjoint: every number goes to the smallest range that covers it.

The number line is cut into cells that hold about equally many range starts. A
range enters the cells of its two ends as a piece; of the ranges that cover a
cell completely only the smallest matters, so one is kept per cell. Each
partition then walks its pieces in order and holds only those open at the time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesift.operators.ranges import merge_ranges
from linesift.session import checkpoint_root

RANGES_PER_CELL = 100_000
_LOWEST, _HIGHEST = -(2**62), 2**62


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Disjoint ``start, end, id`` from pieces ``start, end, size, id`` in order of their starts."""
    still_open: list[tuple[int, int, int]] = []  # (size, -id, end), the owner first
    at = _LOWEST
    owned: list[tuple[int, int, int]] = []

    def advance(until: int) -> None:
        nonlocal at
        while still_open and at < until:
            _, back, end = still_open[0]
            if end < at:
                heapq.heappop(still_open)
                continue
            stop = min(end, until - 1)
            if owned and owned[-1][2] == -back and owned[-1][1] == at - 1:
                owned[-1] = (owned[-1][0], stop, -back)
            else:
                owned.append((at, stop, -back))
            at = stop + 1

    for batch in batches:
        for start, end, size, number in batch[["start", "end", "size", "id"]].itertuples(index=False):
            advance(start)
            at = start
            heapq.heappush(still_open, (size, -number, end))
        if len(owned) > 1:  # the last range may still grow
            yield pd.DataFrame(owned[:-1], columns=["start", "end", "id"])
            del owned[:-1]
    advance(_HIGHEST)
    yield pd.DataFrame(owned, columns=["start", "end", "id"], dtype=np.int64)


def smallest_owner(ranges: DataFrame, ranges_per_cell: int = RANGES_PER_CELL) -> DataFrame:
    """``start, end, id``: longest runs of whole numbers that belong to one of ``ranges`` (columns ``start, end, id``).

    A number belongs to the range that covers the fewest numbers, among equally
    small ones to the greatest ``id``. Ranges with start > end cover nothing.
    Numbers must lie within 62 bits; ids must be unique.
    """
    checkpoint_root(ranges.sparkSession)
    size = (F.col("end") - F.col("start")).alias("size")
    # Of equal ranges only one can own anything.
    rules = ranges.where("start <= end").groupBy("start", "end").agg(F.max("id").alias("id")).select("*", size).checkpoint()
    cells = -(-rules.count() // ranges_per_cell)
    shares = [i / cells for i in range(1, cells)]
    cuts = sorted({int(c) for c in rules.approxQuantile("start", shares, 0.2 / cells)}) if shares else []
    lows = np.array([_LOWEST, *cuts], dtype=np.int64)

    @F.pandas_udf("int")
    def cell(number: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(lows, number.to_numpy(), side="right") - 1)

    first_number = F.lit(lows.tolist())
    last_number = F.lit([*(c - 1 for c in cuts), _HIGHEST])
    placed = rules.withColumn("from", cell("start")).withColumn("to", cell("end"))
    pieces = placed.select(
        F.col("from").alias("cell"), "start", F.least("end", F.get(last_number, F.col("from"))).alias("end"), "size", "id"
    )
    tails = placed.where(F.col("to") > F.col("from")).select(
        F.col("to").alias("cell"), F.get(first_number, F.col("to")).alias("start"), "end", "size", "id"
    )
    across = (
        placed.where(F.col("to") > F.col("from") + 1)
        .select(F.explode(F.sequence(F.col("from") + 1, F.col("to") - 1)).alias("cell"), "size", "id")
        .groupBy("cell")
        .agg(F.min(F.struct("size", (-F.col("id")).alias("back"))).alias("best"))
        .select(
            "cell",
            F.get(first_number, F.col("cell")).alias("start"),
            F.get(last_number, F.col("cell")).alias("end"),
            F.col("best.size").alias("size"),
            (-F.col("best.back")).alias("id"),
        )
    )
    ordered = pieces.union(tails).union(across).repartition("cell").sortWithinPartitions("start")
    owned = ordered.mapInPandas(_walk, "start long, end long, id long")
    if not cuts:
        return owned
    # A range that goes on over a cut was found in two parts.
    owned = owned.checkpoint()
    at_cut = F.col("start").isin(cuts) | (F.col("end") + 1).isin(cuts)
    joined = merge_ranges(owned.where(at_cut), ["id"], "start", "end").select("start", "end", "id")
    return owned.where(~at_cut).union(joined)
