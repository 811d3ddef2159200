"""Removal of repeated and nearly repeated lines across a corpus.

A line goes when an earlier line of the corpus equals it or differs from it by
one character (inserted, deleted or replaced). "Earlier" orders lines by
document id, then by text for rows that share an id, then by line number; the
earliest of each set of copies stays.

Near copies are found by their deletion neighbourhoods. Two lines are one edit
apart exactly when

* they have equal length and agree once the same position is deleted, or
* one of them, with one character deleted, is the other.

So each line emits a hashed key per deletion (with its position for the first
case, without it for the second) plus a key for the whole line, and equal keys
meet in a group. Only the earliest line of a group matters to its members, so
a group costs as much as it has members, never a pair per two members. Each
match is verified by edit distance on the texts.

One edit leaves at least one half of a line as it was. Lines that share no half
with a line of about their length therefore have no near copy, and where a half
is shared, the edit lies in the other. Deletions are emitted only there, which
loses nothing and keeps the keys to the few places that can match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesift.llm.slot_filter import hash_may_occur
from linesift.llm.tables import broadcast_if_small, free_name
from linesift.operators.ranking import with_global_rank
from linesift.session import checkpoint_root

#: Shorter lines (list marks, numbers, single words) only match exactly.
MIN_NEAR_CHARS = 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SAME, _LONGER, _WHOLE = 0, 1, 2


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def deletion_keys(line: str, spans: Iterable[tuple[int, int, int]]) -> np.ndarray:
    """Keys of one-character deletions of ``line`` for spans of ``kind, start, end``.

    The lowest two bits of a key tell its kind: 0 for deletions matched at the
    same position, 1 for deletions that a whole line may equal, 2 for the whole
    line. Kinds 1 and 2 look for each other, 0 for its like.
    """
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    n = len(codes)
    powers = np.cumprod(np.full(n, _BASE, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_mix(codes + np.uint64(1)) * powers)])
    # What follows a deleted character moves one place down: one power less.
    deleted = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(_INVERSE)
    keys = []
    for kind, start, end in spans:
        if kind == _WHOLE:
            hashes = sums[-1:]
        elif kind == _LONGER:
            hashes = deleted[start:end]
        else:
            hashes = deleted[start:end] ^ _mix(np.arange(start + 1, end + 1, dtype=np.uint64))
        keys.append(_mix(hashes) & ~np.uint64(3) | np.uint64(kind))
    return np.unique(np.concatenate(keys)).view(np.int64)


def _emit_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for rank, line, spans in zip(batch["rank"], batch["line"], batch["spans"], strict=True):
            keys = deletion_keys(line, [(s["kind"], s["start"], s["end"]) for s in spans])
            yield pd.DataFrame({"key": keys, "rank": np.int64(rank)})


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every non-blank line with its document (id and text hash) and number, compared without outer spaces."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return (
        rows.select("id", F.xxhash64("text").alias("doc"), F.posexplode(F.split("text", "\n")).alias("no", "line"))
        .withColumn("line", F.trim("line"))
        .where("line != ''")
        .withColumn("k1", F.xxhash64("line"))
        .withColumn("k2", F.xxhash64(F.lit(1), "line"))
    )


def _halves(line: Column) -> Column:
    """Hashes of a line's head and tail, then of its head and tail as the longer one of a pair."""
    hashes = []
    for longer in (0, 1):
        n = F.length(line) - longer
        half = F.floor(n / 2).cast("int")
        hashes += [F.xxhash64(F.lit("head"), n, F.left(line, half)), F.xxhash64(F.lit("tail"), n, F.right(line, n - half))]
    return F.array(*hashes)


def _near_copies(lines: DataFrame, texts: DataFrame, min_chars: int) -> DataFrame:
    """(k1, k2) of the distinct lines that have an earlier line one edit away."""
    halves = texts.where(F.col("halves").isNotNull()).select(
        "k1", "k2", "first", "chars", F.posexplode("halves").alias("side", "half")
    )
    halves = halves.withColumn("longer", F.shiftright("side", 1))
    middle = F.floor((F.col("chars") - F.col("longer")) / 2).cast("int")
    # Where the line can differ from another that shares the half.
    head = F.col("side").bitwiseAND(1) == 0
    start = F.when(head, middle).otherwise(0).alias("start")
    end = F.when(head, F.col("chars")).otherwise(middle + F.col("longer")).alias("end")
    sharing = halves.groupBy("half").agg(F.sum("longer").alias("long"), F.sum(1 - F.col("longer")).alias("short"))

    def span(kind: int, needed: Column) -> Column:
        return F.when(needed, F.struct(F.lit(kind).alias("kind"), start, end))

    standing = F.col("longer") == 0
    spans = F.array_compact(
        F.array(
            span(_SAME, standing & (F.col("short") > 1)),
            span(_WHOLE, standing & (F.col("long") > 0)),
            span(_LONGER, ~standing & (F.col("short") > 0)),
        )
    )
    candidates = (
        halves.join(sharing.where("short > 1 or (short = 1 and long > 0)"), "half")
        .select("k1", "k2", "first", F.explode(spans).alias("span"))
        .groupBy("k1", "k2", "first")
        .agg(F.collect_set("span").alias("spans"))
    )
    ranked = with_global_rank(candidates, ["first"], rank_type="long").select("k1", "k2", "spans", "rank")
    worded = (
        lines.where(F.length("line") >= min_chars)
        .join(broadcast_if_small(ranked), ["k1", "k2"])
        .groupBy("k1", "k2", "rank")
        .agg(F.first("line").alias("line"), F.first("spans").alias("spans"))
        .checkpoint()
    )
    keys = worded.select("rank", "line", "spans").repartition("rank").mapInPandas(_emit_keys, "key long, rank long")
    kind = F.col("key").bitwiseAND(3)
    # Few distinct lines share a key: they differ in one character at one place, or all but one have a character more.
    meeting = Window.partitionBy(F.when(kind == _SAME, F.col("key")).otherwise(F.col("key").bitwiseOR(3)))

    def earliest(wanted: int) -> Column:
        return F.min(F.when(kind == wanted, F.col("rank"))).over(meeting)

    partner = F.when(kind == _SAME, earliest(_SAME)).when(kind == _LONGER, earliest(_WHOLE)).otherwise(earliest(_LONGER))
    pairs = keys.select("rank", partner.alias("partner")).where("partner < rank").distinct()
    other = worded.select(F.col("rank").alias("partner"), F.col("line").alias("earlier"))
    return (
        pairs.join(worded, "rank")
        .join(other, "partner")
        .where(F.levenshtein("line", "earlier", 1).between(0, 1))
        .select("k1", "k2")
        .distinct()
    )


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_near_chars: int = MIN_NEAR_CHARS
) -> DataFrame:
    """Line numbers to remove: ``id, doc, removed`` with one row per document that loses lines.

    ``doc`` is the hash of the document's text, so that rows sharing an id
    stay apart. Rows equal in id and text count as one document. Blank lines
    are never removed; null texts have no lines; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    lines = _lines(docs, id_col, text_col)
    place = F.struct("id", "doc", "no")
    halves = F.when(F.length("line") >= min_near_chars, _halves(F.col("line")))
    texts = (
        lines.select("k1", "k2", F.struct(place.alias("first"), F.length("line").alias("chars"), halves.alias("halves")).alias("at"))
        .groupBy("k1", "k2")
        .agg(F.min("at").alias("at"), F.count(F.lit(1)).alias("n"))
        .select("k1", "k2", "n", "at.*")
        .checkpoint()
    )
    near = _near_copies(lines, texts, min_near_chars).withColumn("near", F.lit(True))
    copied = (
        texts.select("k1", "k2", "n", "first")
        .join(near, ["k1", "k2"], "left")
        .where("n > 1 or near")
        .select("k1", "k2", "first", F.coalesce("near", F.lit(False)).alias("near"))
    )
    return (
        lines.select("k1", "k2", place.alias("place"))
        .join(broadcast_if_small(copied), ["k1", "k2"])
        .where("near or place > first")
        .groupBy("place.id", "place.doc")
        .agg(F.collect_set("place.no").alias("removed"))
    )


def dedup_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    removed_col: str | None = None,
    min_near_chars: int = MIN_NEAR_CHARS,
) -> DataFrame:
    """``docs`` with repeated and nearly repeated lines taken out of the text; every row stays.

    ``removed_col`` adds the sorted numbers (from 0) of the removed lines. A
    document made only of repeated lines keeps an empty text; a null text
    stays null. Other columns pass through whatever their names.
    """
    removed = repeated_lines(docs, id_col, text_col, min_near_chars)
    rid, rdoc, rlist, lines, doc = (
        free_name(docs, c) for c in ("removed_id", "removed_doc", "removed_list", "all_lines", "text_hash")
    )
    removed = removed.toDF(rid, rdoc, rlist).checkpoint()
    hashed = docs.withColumn(doc, F.xxhash64(text_col))
    # Texts that surely keep all lines need no shuffle.
    loses = hash_may_occur(removed.select(rdoc), F.col(doc))
    none = F.array().cast("array<int>")
    whole = hashed.where(~loses).select(*docs.columns, *([none.alias(removed_col)] if removed_col else []))
    # Only the split text crosses the join; the text is put together again above it.
    split = hashed.where(loses).withColumn(lines, F.split(text_col, "\n")).drop(text_col)
    joined = split.join(removed, F.col(id_col).eqNullSafe(F.col(rid)) & (F.col(doc) == F.col(rdoc)), "left")
    gone = F.coalesce(F.array_sort(rlist), none)
    stays = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    cleaned = F.array_join(F.transform(stays, lambda i: F.get(F.col(lines), i)), "\n")
    columns = [F.when(F.col(lines).isNotNull(), cleaned).alias(c) if c == text_col else F.col(c) for c in docs.columns]
    return whole.union(joined.select(*columns, *([gone.alias(removed_col)] if removed_col else [])))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its repeated lines removed: ``doc_id, text, removed_lines``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs, removed_col="removed_lines")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, ``n_chars`` brought up to date."""
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
