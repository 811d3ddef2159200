"""Exact nearest vectors by inner product, with Fagin's threshold algorithm.

Vectors are dealt into blocks. Each block keeps one list per dimension, sorted
by value. For a query, the lists are walked from the end that its component
favours; vectors met for the first time are scored in full, and the values
last read bound the score of every vector not met yet. The walk ends when that
bound is below the kth best score, so no better or equal vector can be missed.

Queries are dealt into blocks too. Every pair of a query block and a vector
block is one group of bounded size; it returns k rows per query, and a last
pass over those rows picks the k best. The work is the given query set against
all vectors, in blocks; no list of all vectors is ever held by one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.operators.ranking import top_n_per_group

#: Rows of one block: with 64 components some 4 MB of numbers and 4 MB of lists.
BLOCK_ROWS = 8192
#: List entries read per dimension before the first look at the bound.
STEP = 32

_FOUND = "query_id long, vec_id long, score long"


def stretches(length: int) -> Iterator[tuple[int, int]]:
    """A list's places in parts, each twice as long as the one before: a long walk takes few looks at the bound."""
    start, step = 0, STEP
    while start < length:
        yield start, min(start + step, length)
        start, step = start + step, 2 * step


class SortedLists:
    """One block of whole-number vectors with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors.T, axis=1, kind="stable")

    def top(self, query: np.ndarray, query_id: int, k: int) -> list[tuple[int, int]]:
        """The k best (score, vec_id), ties to the smaller id; rows with the query's own id take no part."""
        n = len(self.ids)
        high, low = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        met = self.ids == query_id
        rows, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=query.dtype)
        for start, stop in stretches(n):
            known = met.copy()
            met[self.lists[high, n - stop : n - start]] = True
            met[self.lists[low, start:stop]] = True
            if not len(high) and not len(low):
                met[:] = True
            fresh = np.flatnonzero(met & ~known)
            rows, scores = np.concatenate([rows, fresh]), np.concatenate([scores, self.vectors[fresh] @ query])
            if len(rows) > k:
                good = scores >= np.partition(scores, -k)[-k]
                rows, scores = rows[good], scores[good]
            best = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[best], scores[best]
            bound = self.vectors[self.lists[high, n - stop], high] @ query[high]
            bound += self.vectors[self.lists[low, stop - 1], low] @ query[low]
            if met.all() or (len(rows) == k and bound < scores[-1]):
                break
        return [(int(score), int(vec)) for score, vec in zip(scores, self.ids[rows], strict=True)]


def _largest(numbers: np.ndarray) -> int:
    return max(int(numbers.max()), -int(numbers.min()))


def _search(k: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(vectors) and len(queries):
            block = np.stack(vectors["vector"].to_numpy()).astype(np.int64, copy=False)
            asked = [np.asarray(query, dtype=np.int64) for query in queries["vector"]]
            # Floats multiply faster, and whole numbers stay exact in them: below 2**24 in short ones, below 2**53 in long ones.
            highest = block.shape[1] * _largest(block) * max(map(_largest, asked))
            kind = np.float32 if highest < 2**24 else np.float64 if highest < 2**53 else np.int64
            block = block.astype(kind, copy=False)
            lists = SortedLists(vectors["id"].to_numpy(), block)
            del block
            for query_id, query in zip(queries["id"], asked, strict=True):
                rows += [(query_id, v, s) for s, v in lists.top(query.astype(kind), query_id, k)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"], dtype="int64")

    return search


def top_k_by_inner_product(queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k highest integer inner products of each query.

    Both tables have ``id long`` and ``vector array<bigint>``; only vectors of
    the query's length are compared, and a row with the query's id is left
    out. Ties go to the smaller id. Fewer than k candidates give fewer rows.
    Null and empty vectors take no part. Repeated query rows count once;
    repeated vector rows count as often as they occur.
    """
    vectors = vectors.select("id", "vector").where(F.size("vector") > 0)
    queries = queries.select("id", "vector").where(F.size("vector") > 0).dropDuplicates(["id", "vector"])
    spread = vectors.sparkSession.sparkContext.defaultParallelism
    total = vectors.count()
    # Small tables still use every core; beyond that a block has a fixed size.
    v_blocks = max(math.ceil(total / block_rows), min(spread, math.ceil(total / 1024)), 1)
    q_blocks = max(math.ceil(queries.count() / block_rows), 1)

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    size = F.size("vector").alias("size")
    dealt = vectors.select("id", "vector", size, block(v_blocks).alias("v"), every(q_blocks).alias("q"))
    asked = queries.select("id", "vector", size, block(q_blocks).alias("q"), every(v_blocks).alias("v"))
    cell = ["size", "v", "q"]
    found = dealt.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInPandas(_search(k), _FOUND)
    order = [F.desc("score"), F.asc("vec_id")]
    return top_n_per_group(found, ["query_id"], order, k).select("query_id", "rank", "vec_id", "score")


def quantised(embeddings: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """``id, vector`` with every component ``x`` as floor(scale * x); vectors holding null, NaN or infinity go."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(finite)
        .select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = quantised(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    return top_k_by_inner_product(vectors.where("id % 50 = 0"), vectors, k=5)
