"""Resampling a corpus towards the word use of a target.

Every text is a bag of features: runs of 1 to ``max_words`` neighbouring words,
hashed by CRC-32 into a fixed number of buckets. A bucket gains the logarithm of
how much more often the target uses it than the corpus does (each bucket counted
once more, so none is empty), and a document weighs the mean gain of its
features. Adding Gumbel noise to the weights and keeping the highest sums draws
documents in proportion to their importance, without replacement.

The checksums of all features of a block of texts come from one table. CRC-32 is
linear: apart from a constant for its length, the checksum of a span is the XOR
of what each byte adds at its distance from the span's end. So each byte is
looked up by distance and value, and ``bitwise_xor.reduceat`` folds the spans.
Spans longer than the table are folded block by block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.llm.byte_words import blocks, split_words
from linesift.operators.ranking import with_global_rank
from linesift.session import checkpoint_root

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = "2024"

#: Distances from the end that the table covers; longer spans take several blocks.
REACH = 64


def _position_table() -> np.ndarray:
    """What a byte adds to the checksum at each distance from the end of the text; row 0 is for the space behind it."""
    zero = zlib.crc32(b"\0")
    last = np.array([zlib.crc32(bytes([b])) ^ zero for b in range(256)], dtype=np.uint32)
    rows = [np.zeros(256, dtype=np.uint32), last]
    while len(rows) <= REACH:
        rows.append((rows[-1] >> np.uint32(8)) ^ last[rows[-1] & np.uint32(255)])
    return np.stack(rows)


_TABLE = _position_table()
_LENGTH_PARTS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], dtype=np.uint32)


def _past_block(state: np.ndarray) -> np.ndarray:
    """The part that ``state`` adds once a whole block follows it."""
    for _ in range(REACH):
        state = (state >> np.uint32(8)) ^ _TABLE[1][state & np.uint32(255)]
    return state


def span_checksums(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """CRC-32 of every ``data[cuts[i] : cuts[i + 1] - 1]``."""
    sizes = np.diff(cuts) - 1
    if not len(sizes):
        return np.empty(0, dtype=np.uint32)
    from_end = np.repeat(cuts[1:] - 1, sizes + 1) - np.arange(cuts[0], cuts[-1])
    long = np.flatnonzero(sizes > REACH)
    parts = _TABLE.ravel()[np.minimum(from_end, REACH) * 256 + data[cuts[0] : cuts[-1]]]
    sums = np.bitwise_xor.reduceat(parts, cuts[:-1] - cuts[0])
    sums ^= _LENGTH_PARTS[np.minimum(sizes, REACH)]
    if len(long):
        sums[long] = _long_checksums(data, cuts[long], cuts[long + 1] - 1)
    return sums


def _long_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of spans of any length, folded in blocks that are counted from the spans' ends."""
    sizes = ends - starts
    state = np.zeros(len(starts), dtype=np.uint32)
    for block in range(int(sizes.max() - 1) // REACH, -1, -1):
        begun = np.flatnonzero(sizes > block * REACH)
        places = (ends[begun] - (block + 1) * REACH)[:, None] + np.arange(REACH)
        parts = _TABLE[np.arange(REACH, 0, -1), data[np.maximum(places, 0)]]
        parts[places < starts[begun, None]] = 0
        state[begun] = _past_block(state[begun]) ^ np.bitwise_xor.reduce(parts, axis=1)
    kinds, which = np.unique(sizes, return_inverse=True)
    return state ^ np.array([zlib.crc32(bytes(int(n))) for n in kinds], dtype=np.uint32)[which]


def feature_buckets(texts: pa.Array, max_words: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and row of every feature, sorted by row, and the number of words of each row."""
    words = split_words(texts)
    n_words = np.bincount(words.rows, minlength=len(texts))
    found, rows = [], []
    for n in range(1, max_words + 1):
        for first in range(min(n, max(0, len(words) - n + 1))):  # runs that start n words apart do not overlap
            cuts = words.cuts[first::n]
            heads = np.arange(first, first + n * (len(cuts) - 1), n)
            whole = words.rows[heads] == words.rows[heads + n - 1]
            found.append(span_checksums(words.data, cuts)[whole].astype(np.int64) % buckets)
            rows.append(words.rows[heads][whole])
    if not found:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), n_words
    if len(found) == 1:
        return found[0], rows[0], n_words
    order = np.argsort(np.concatenate(rows), kind="stable")
    return np.concatenate(found)[order], np.concatenate(rows)[order], n_words


def bucket_counts(table: DataFrame, text_col: str = "text", max_words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for first, last in blocks(batch.column(0)):
                found, _, _ = feature_buckets(batch.column(0)[first:last], max_words, buckets)
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    texts = table.select(F.col(text_col).cast("string").alias("text"))
    counted = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    result = np.zeros(buckets, dtype=np.int64)
    for row in counted.collect():  # a row per bucket
        result[row["bucket"]] = row["n"]
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's use in the target over that in the corpus, rounded down."""
    s_all, t_all, size = float(corpus.sum()), float(target.sum()), len(corpus)
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size)))) for s, t in pairs], dtype=np.int64
    )


def text_weight(text: Column, gains: np.ndarray, max_words: int = 1) -> Column:
    """Struct of ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down (0 without features)."""

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[np.empty(0, dtype=np.int64)] for _ in range(3)]
        for first, last in blocks(texts):
            found, rows, n_words = feature_buckets(texts[first:last], max_words, len(gains))
            ends = np.searchsorted(rows, np.arange(last - first + 1))
            sums = np.concatenate([[0], np.cumsum(gains[found])])
            n = np.diff(ends)
            for column, values in zip(columns, (n_words, n, np.diff(sums[ends]) // np.maximum(n, 1)), strict=True):
                column.append(values)
        names = ["n_words", "n_features", "weight"]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in columns], names)

    return weigh(F.coalesce(text.cast("string"), F.lit("")))


def _noisy_score(weight: Column, id_col: Column, seed: str) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))
    return (weight + noise).cast("long")


def draw_order(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    max_words: int = 1,
    buckets: int = BUCKETS,
    seed: str = SEED,
) -> DataFrame:
    """``id, n_features, weight, score, rank`` of every row of ``docs``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    (rounded down) have a rank, from 1 by falling score; ties go to the smaller
    id. Null and empty texts have no features and weigh 0. Rows that share an
    id share their noise. An empty table gives no rows; an empty target gives
    gains that only reflect how common a bucket is.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(
        bucket_counts(docs, text_col, max_words, buckets), bucket_counts(target, text_col, max_words, buckets)
    )
    weighed = docs.select(F.col(id_col).alias("id"), text_weight(F.col(text_col), gains, max_words).alias("found"))
    scored = weighed.select(
        "id",
        "found.n_features",
        "found.weight",
        _noisy_score(F.col("found.weight"), F.col("id"), seed).alias("score"),
        (F.col("found.n_words") >= min_words).alias("eligible"),
    ).checkpoint()
    drawn = scored.where("eligible").count() * percent // 100
    ranked = with_global_rank(scored, [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("id")], "place", rank_type="long")
    return ranked.select("id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that ``draw_order`` ranks, with all their columns; ``options`` are those of ``draw_order``.

    Rows without an id are left out, and rows that share a drawn id all stay.
    """
    drawn = draw_order(docs, target, id_col, **options).where(F.col("rank").isNotNull()).select("id").distinct()
    return docs.join(drawn, docs[id_col] == drawn["id"], "left_semi")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight, score and, if drawn towards the benchmark texts, its rank."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("text")
    return draw_order(docs, target).withColumnRenamed("id", "doc_id")
