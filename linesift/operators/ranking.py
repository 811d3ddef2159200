"""Ordering and ranking that scale past one task.

* ``top_k``: the first k rows of a global order; plans as a per-partition
  top-k and one merge of k rows per partition (TakeOrderedAndProject).
* ``top_n_per_group``: ``row_number() <= n`` per group; Spark adds a
  WindowGroupLimit on both sides of the shuffle, so even a group holding a
  third of the rows sends only n rows per map task across the network.
* ``with_global_rank``: a dense 1-based position over the whole table (and,
  optionally, within groups) without a single-partition window. Rows are
  range-partitioned and sorted, frozen with a reliable checkpoint, and each
  row adds the row count of the partitions before it to its index inside its
  own partition. A large group is spread over several range partitions, so
  no group has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesift.session import checkpoint_root

ColumnLike = Column | str


def top_k(df: DataFrame, order: Sequence[ColumnLike], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based position."""
    limited = df.orderBy(*order).limit(k)
    # At most k rows remain, so a window over one partition is cheap here.
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[ColumnLike], n: int | None, rank_col: str = "rank"
) -> DataFrame:
    """Rows of each group numbered 1, 2, ... under ``order``; keep the first ``n`` (all if None)."""
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked if n is None else ranked.where(F.col(rank_col) <= n)


def with_global_rank(
    df: DataFrame,
    order: Sequence[ColumnLike],
    rank_col: str = "rank",
    group: Sequence[str] = (),
    tiebreak: Sequence[ColumnLike] = (),
    rank_type: str = "int",
) -> DataFrame:
    """Add a dense 1-based position of type ``rank_type`` under ``order``, restarting in every ``group``.

    Rows equal in every ordering column get distinct positions in an arbitrary
    order. ``tiebreak`` columns (say a unique line id) are appended to the
    sort key only to split such rows: range partitioning keeps equal keys in
    one partition, so a value repeated in a third of the rows would otherwise
    land in one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [*group, *order, *tiebreak]
    laid = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    ).checkpoint(eager=True)

    # One row per partition: small whatever the table size.
    sizes = dict(laid.groupBy("_pid").count().collect())
    n_parts = laid.rdd.getNumPartitions()
    offsets, running = [], 0
    for pid in range(n_parts):
        offsets.append(running)
        running += sizes.get(pid, 0)
    literals = [F.lit(o).cast("long") for o in offsets] or [F.lit(0).cast("long")]
    offset = F.element_at(F.array(*literals), F.col("_pid") + 1)
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    positioned = laid.withColumn("_pos", offset + within + 1)

    if group:
        firsts = positioned.groupBy(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)]).agg(
            F.min("_pos").alias("_first")
        )
        cond = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)]
        positioned = positioned.join(firsts, on=cond, how="inner").withColumn(
            "_pos", F.col("_pos") - F.col("_first") + 1
        )
    out_cols = [c for c in df.columns]
    return positioned.select(*out_cols, F.col("_pos").cast(rank_type).alias(rank_col))
