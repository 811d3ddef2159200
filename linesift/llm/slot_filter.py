"""A filter of fixed size over any number of hashes.

A hash sets one of 2**27 slots. A hash whose slot is empty was not among them;
one whose slot is set may have been, so what passes still meets an exact join
or count. More hashes make the filter let more pass, never larger or wrong.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 27


def build_filter(hashes: DataFrame) -> np.ndarray:
    """The slots that the one column of ``hashes`` (64-bit numbers) sets, 64 to a number: 16 MB at most."""
    slot = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - SLOT_BITS)
    slots = hashes.select(F.shiftright(slot, 6).cast("int").alias("place"), slot.bitwiseAND(63).cast("int").alias("bit"))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    words = slots.groupBy("place").agg(F.bit_or(one).alias("word")).toPandas()
    table = np.zeros(1 << (SLOT_BITS - 6), dtype=np.uint64)
    table[words["place"].to_numpy(dtype=np.int64)] = words["word"].to_numpy(dtype=np.int64).view(np.uint64)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for every hash that was surely not given to ``build_filter``."""
    slots = hashes >> np.uint64(64 - SLOT_BITS)
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) > 0


def hash_may_occur(hashes: DataFrame, wanted: Column) -> Column:
    """False where ``wanted``, never null, is surely not in the one column of ``hashes``."""
    table = hashes.sparkSession.sparkContext.broadcast(build_filter(hashes))

    @F.arrow_udf("boolean")
    def occurs(values: pa.Array) -> pa.Array:
        return pa.array(may_hold(table.value, values.to_numpy().view(np.uint64)))

    return occurs(wanted)
