"""Mixing sources to target weights by capped water-filling.

Every source has a weight and a cap: the most times its text may be repeated.
The wanted total is shared by weight; sources above their cap are held at it
and the excess is reshared by weight among the others until none is above.
The sharing ends at one level L with ``target = min(cap, L * weight)``.

A source then takes every document ``floor(target / size)`` times and draws
the rest from a seeded random order of its documents: those before a cut get
one more copy. The cut lies where the running size meets the remainder, so a
source misses its target by at most one document. It is found from bucket
sums, then inside one bucket, so no source is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesift.llm.tables import broadcast_if_small, free_name
from linesift.operators.ranking import with_global_rank
from linesift.session import checkpoint_root

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_EPOCHS = 2
#: Slices of a source's random order; one of them is sorted to find the cut.
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Add ``target`` to ``source, source_size`` rows (one per source).

    Sources in code point order, null last, take the weights in turn. Sources of
    equal size and weight fill at the same level, so levels are sought among
    those kinds. Their number grows with the root of the corpus size at most,
    however many sources there are.
    """
    ranked = with_global_rank(sizes, [F.col("source").isNull(), "source"], "turn", rank_type="long")
    weighted = ranked.select(
        "source",
        "source_size",
        F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("turn") - 1, F.lit(len(weights)))).alias("weight"),
        (F.col("source_size") * F.lit(float(max_epochs))).alias("cap"),
    )
    kinds = weighted.groupBy("cap", "weight").agg(
        F.sum("source_size").alias("size"), F.sum("cap").alias("caps"), F.sum("weight").alias("weights")
    )
    # If the kinds that fill first are held at their caps, the others reach this level; the true level is the highest.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "weight")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wanted = F.sum("size").over(every) * F.lit(float(share))
    level = (wanted - F.coalesce(F.sum("caps").over(before), F.lit(0.0))) / F.sum("weights").over(onwards)
    highest = F.lit(kinds.select(level.alias("level")).agg(F.max("level")).first()[0]).cast("double")
    return weighted.select("source", "source_size", F.least("cap", highest * F.col("weight")).alias("target"))


def _draw(id_col: str, text_col: str, seed: int) -> Column:
    """A document's place in the random order of its source; equal for repeated rows."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def mix_plan(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """One row per source: ``source, source_size, target, whole, cut``.

    A document is taken ``whole`` times, once more if its draw is at most
    ``cut`` (null: never).
    """
    checkpoint_root(docs.sparkSession)
    drawn = docs.select(
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        _draw(id_col, text_col, seed).alias("draw"),
    )
    bucket = F.shiftright("draw", 52)  # BUCKETS values, in the order of the draws
    slices = drawn.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size")).checkpoint()
    sized = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sized, weights, share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    planned = targets.withColumn("whole", whole.cast("int")).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size")
    )
    same = F.col("source").eqNullSafe(F.col("of"))
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    summed = slices.withColumn("before", F.coalesce(F.sum("size").over(running), F.lit(0)))
    # The bucket in which the remainder runs out, and what earlier buckets have used of it.
    crossed = (
        summed.join(planned.select(F.col("source").alias("of"), "rest"), same)
        .where("before < rest and before + size >= rest")
        .select(F.col("source").alias("of"), "bucket", "before", "rest")
    )
    inside = Window.partitionBy("of").orderBy("draw")
    cuts = (
        drawn.withColumn("bucket", bucket)
        .join(crossed.withColumnRenamed("bucket", "at"), same & (F.col("bucket") == F.col("at")))
        .groupBy("of", "draw", "before", "rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("upto", F.col("before") + F.sum("size").over(inside))
        # A document is drawn if at least half of it fits.
        .where("upto - size / 2 <= rest")
        .groupBy("of")
        .agg(F.max("draw").alias("cut"))
    )
    first = crossed.select(F.col("of").alias("edge_of"), F.when(F.col("bucket") > -BUCKETS // 2, F.shiftleft("bucket", 52) - 1).alias("edge"))
    cut = planned.join(cuts, same, "left").drop("of").join(first, F.col("source").eqNullSafe(F.col("edge_of")), "left")
    return cut.select("source", "source_size", "target", "whole", F.coalesce("cut", "edge").alias("cut"))


def with_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
    copies_col: str = "copies",
    **sharing,
) -> DataFrame:
    """``docs`` with ``copies_col`` (times the mix takes the row) and the source's size and target.

    Added columns are ``copies_col``, ``source_size`` and ``target``; use a
    narrow table if it has columns of those names. Null sources form a source
    of their own, null and blank texts have size zero, repeated rows are drawn
    alike, an empty table stays empty. Reruns give the same copies.
    """
    plan = mix_plan(docs, id_col, text_col, source_col, seed=seed, **sharing)
    of, cut, whole = (free_name(docs, c) for c in ("mix_source", "mix_cut", "mix_whole"))
    plan = plan.toDF(of, "source_size", "target", whole, cut)
    drawn = F.coalesce(_draw(id_col, text_col, seed) <= F.col(cut), F.lit(False)).cast("int")
    joined = docs.join(broadcast_if_small(plan), F.col(source_col).eqNullSafe(F.col(of)))
    return joined.withColumn(copies_col, F.col(whole) + drawn).drop(of, cut, whole)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document: ``doc_id, size, source_size, target, taken``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    size = word_count(F.col("text"))
    return with_copies(docs).select(
        "doc_id", size.alias("size"), "source_size", "target", (size * F.col("copies")).alias("taken")
    )


def repeat_to_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, none, once or more."""
    copies = free_name(docs, "copies")
    mixed = with_copies(docs, copies_col=copies)
    repeated = mixed.withColumn(copies, F.explode(F.array_repeat(F.lit(1), F.col(copies))))
    return repeated.select(*docs.columns)
