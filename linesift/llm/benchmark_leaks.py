"""Benchmark passages in a corpus, found by winnowing.

Every run of ``K_WORDS`` words has a hash, and of the runs inside each window of
``window`` words the smallest hash is kept. A window keeps the same hash wherever
it occurs, so a document that shares ``window`` words in a row with a benchmark
item shares a fingerprint with it. Windows whose fingerprint no item has are
passed over; the others are extended to the whole window by comparing its hash
too, and neighbouring windows add up to the whole shared span.

An item shorter than a window is one window as long as itself.

Texts stay where they are. What is shuffled are windows that carry an item's
fingerprint, a few numbers each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.llm.byte_words import blocks, mix, run_hashes, split_words
from linesift.llm.slot_filter import build_filter, may_hold
from linesift.llm.tables import broadcast_if_small
from linesift.session import checkpoint_root

WINDOW = 10
K_WORDS = 5

_FOUND = "struct<n_words: long, windows: array<struct<at: int, size: int, fingerprint: long, whole: long>>>"


def _fingerprints(hashes: np.ndarray, window: int, k: int) -> np.ndarray:
    """The smallest hash of ``k`` words inside each run of ``window`` words."""
    grams = run_hashes(hashes, k)
    size = max(0, len(hashes) - window + 1)
    kept = grams[:size]
    for i in range(1, window - k + 1):
        kept = np.minimum(kept, grams[i : i + size])
    return kept


def _windows(texts: pa.Array, sizes: list[int], k: int, fingerprints: np.ndarray | None) -> pa.Array:
    """Words of each text, and its windows of the given sizes that have one of the ``fingerprints`` (all, if None).

    Without ``fingerprints``, a text shorter than the largest size is one window and ``sizes`` are not used otherwise.
    """
    words = split_words(texts)
    hashes, n_words = words.hashes(), np.bincount(words.rows, minlength=len(texts))
    found = []
    for size in sizes:
        kept = _fingerprints(hashes, size, min(k, size))
        fits = words.rows[: len(kept)] == words.rows[size - 1 :]
        if fingerprints is None:
            fits &= (n_words[words.rows[: len(kept)]] == size) | (size == max(sizes))
        else:
            fits &= may_hold(fingerprints, kept)
        at = np.flatnonzero(fits)
        # A second hash, of all words, from word hashes that the fingerprint does not use.
        whole = np.zeros(len(at), dtype=np.uint64)
        for i in range(size):
            whole = mix(whole + hashes[at + i])
        found.append((at, np.full(len(at), size), kept[at], whole))
    at, size, kept, whole = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.argsort(at, kind="stable")
    at, size, kept, whole = at[order], size[order], kept[order], whole[order]
    row = words.rows[at]
    first_word = np.concatenate([[0], np.cumsum(n_words)])
    windows = pa.StructArray.from_arrays(
        [
            pa.array(at - first_word[row], pa.int32()),
            pa.array(size, pa.int32()),
            pa.array(kept.view(np.int64)),
            pa.array(whole.view(np.int64)),
        ],
        ["at", "size", "fingerprint", "whole"],
    )
    ends = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32())
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.ListArray.from_arrays(ends, windows)], ["n_words", "windows"])


def text_windows(text: Column, sizes: list[int], k: int = K_WORDS, fingerprints=None) -> Column:
    """Struct of ``n_words`` and ``windows``; ``fingerprints`` is a broadcast filter of those to look for.

    Without it, every window of the largest size is listed, and texts with fewer words give one window.
    """

    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        wanted = None if fingerprints is None else fingerprints.value
        parts = [_windows(texts[first:last], sizes, k, wanted) for first, last in blocks(texts)]
        return pa.concat_arrays(parts or [_windows(texts, sizes, k, wanted)])

    return find(F.coalesce(text.cast("string"), F.lit("")))


def _hit_words(spans: Column) -> Column:
    """Number of words inside any of the ``spans`` (at, end), sorted by their start."""
    none = F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        spans,
        none,
        lambda seen, s: F.struct(
            F.greatest(seen["to"], s["end"]).alias("to"),
            (seen["n"] + F.greatest(s["end"] - F.greatest(seen["to"], s["at"]), F.lit(0))).alias("n"),
        ),
        lambda seen: seen["n"],
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    k: int = K_WORDS,
) -> DataFrame:
    """``id, n_words, n_hit, items`` for every row of ``docs``.

    ``n_hit`` counts the words that lie in a run of ``window`` words shared with
    an item, or in all words of a shorter item; ``items`` are those items' ids as
    sorted strings. Null and empty texts have no words. Items without words or
    id match nothing, and repeated items count once. Rows of ``docs`` are judged
    one by one, whatever their ids.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    every_size = list(range(1, window + 1))
    listed = benchmark.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).cast("string").alias("item"), text_windows(F.col(item_text_col), every_size, k).alias("found")
    )
    known = listed.select("item", F.explode("found.windows").alias("w")).select("item", "w.size", "w.fingerprint", "w.whole")
    key = ["size", "fingerprint", "whole"]
    # Many windows belong to the same items, so documents carry a hash of the set instead of the ids.
    sets = known.groupBy(*key).agg(F.array_sort(F.collect_set("item")).alias("items")).withColumn("set", F.xxhash64("items"))
    sets = sets.checkpoint()
    sizes = sorted(r["size"] for r in sets.select("size").distinct().collect())  # at most one per size up to the window
    wanted = spark.sparkContext.broadcast(build_filter(sets.select("fingerprint")))

    marked = docs.select(
        F.col(id_col).alias("id"), text_windows(F.col(text_col), sizes or [window], k, wanted).alias("found")
    ).checkpoint()
    # Stored rows keep their number.
    marked = marked.select("id", "found.*", F.monotonically_increasing_id().alias("row"))
    hits = (
        marked.select("row", F.explode("windows").alias("w"))
        .select("row", "w.*")
        .join(broadcast_if_small(sets.select(*key, "set")), key)
        .groupBy("row")
        .agg(
            _hit_words(F.array_sort(F.collect_set(F.struct("at", (F.col("at") + F.col("size")).alias("end"))))).alias("n_hit"),
            F.array_sort(F.collect_set("set")).alias("sets"),
        )
        .withColumn("kind", F.xxhash64("sets"))
        .checkpoint()
    )
    # Documents that hold the same items share one list, built once.
    item_lists = (
        hits.select("kind", "sets")
        .dropDuplicates(["kind"])
        .select("kind", F.explode("sets").alias("set"))
        .join(sets.select("set", "items").dropDuplicates(["set"]), "set")
        .select("kind", F.explode("items").alias("item"))
        .groupBy("kind")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    told = hits.select("row", "n_hit", "kind").join(broadcast_if_small(item_lists), "kind")
    return marked.join(told, "row", "left").select(
        "id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that share a passage with the benchmark; ``options`` are those of ``find_leaks``.

    All rows that share the id of such a document go; rows without an id stay.
    """
    leaked = find_leaks(docs, benchmark, id_col, **options).where("n_hit > 0").select("id").distinct()
    return docs.join(leaked, docs[id_col] == leaked["id"], "left_anti")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stem from benchmark items, and from which."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")
    return find_leaks(docs, benchmark).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
