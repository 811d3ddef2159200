"""Near-duplicate documents by 64-bit similarity fingerprints.

Each document's word shingles are hashed; a fingerprint bit is set where more
than half of the hashes have it set. Similar texts differ in few bits, and two
documents are linked when at most ``MAX_BITS`` bits differ.

Candidates come from an inverted index over byte positions. Four differing
bits touch at most four of the eight bytes, so a linked pair shares at least
four bytes in place: that is the guaranteed minimum of matches. A posting list
per single byte would hold 1/256 of all documents, whatever the corpus size,
so postings are kept per combination of four positions with their bytes. A
pair in one list has reached the minimum, a pair in none has not, and lists
stay short. Distances are then verified on the fingerprints.

Only distinct fingerprints are indexed, so exact copies cost nothing here. In
a list, fingerprints are linked by walking from one to its neighbours and
setting aside what has been reached: a dense group of n near copies gives
n - 1 links instead of a link per pair. Long lists are cut into blocks that
are compared two by two, so no task depends on a list's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesift.llm.tables import broadcast_if_small, free_name, join_facts
from linesift.llm.components import connected_components
from linesift.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints of one posting list that are compared in one go.
LIST_BLOCK = 20_000
#: Lists are measured on one fingerprint in so many; the measure only decides how lists are dealt out.
MEASURED = 64

_SPACES = b" \t\n\x0b\x0c\r"
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint of one text; a text without words has fingerprint zero."""
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - shingle_words + 1].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(starts, ends[shingle_words - 1 :].tolist(), strict=True)])
    ones = np.zeros(64, dtype=np.int64)
    table = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8)
    for start in range(0, len(table), 1 << 16):  # unpacked bits take eight times the room
        ones += np.unpackbits(table[start : start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(table)).tobytes(), "big")


def text_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit number; null counts as an empty text."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return hashed(F.coalesce(text, F.lit("")))


def _postings(fp: Column, max_bits: int) -> Column:
    """A key for each choice of as many byte positions as any linked pair shares, with the bytes there."""
    keys = []
    for n, places in enumerate(combinations(range(8), 8 - max_bits)):
        mask = sum(0xFF << (8 * p) for p in places)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(n).cast("byte").alias("places"), fp.bitwiseAND(F.lit(signed)).alias("bytes")))
    return F.explode(F.array(*keys))


def _chains(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all ``values`` reachable from each other in steps of at most ``max_bits`` bits."""
    rest = values
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        root = reached[0]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= max_bits
            for value in rest[near]:
                yield int(root), int(value)
            reached.extend(rest[near])
            rest = rest[~near]


def _link_lists(max_bits: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: pd.DataFrame | None = None  # the last list may go on in the next batch
        columns = ["places", "bytes", "block"]

        def links(table: pd.DataFrame) -> pd.DataFrame:
            keys = table[columns].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
            ends = np.append(starts[1:], len(keys))
            fps = table["fp"].to_numpy().view(np.uint64)
            pairs = [p for s, e in zip(starts, ends, strict=True) if e - s > 1 for p in _chains(fps[s:e], max_bits)]
            return pd.DataFrame(np.array(pairs, dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

        for batch in batches:
            table = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(table):
                last = (table[columns] == table[columns].iloc[-1]).all(axis=1).to_numpy()
                held = table[last]
                if not last.all():
                    yield links(table[~last])
        if held is not None:
            yield links(held)

    return link


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fp`` values within ``max_bits`` of each other, directly or in steps."""
    postings = fingerprints.select("fp", _postings(F.col("fp"), max_bits).alias("key")).select("key.*", "fp")
    length = F.col("count") * MEASURED
    long = (
        postings.where(F.pmod(F.xxhash64("fp"), F.lit(MEASURED)) == 0)
        .groupBy("places", "bytes")
        .count()
        .where(length > LIST_BLOCK)
        .select("places", "bytes", (F.ceil(length / LIST_BLOCK).cast("int") + 1).alias("blocks"))
    )
    # A row of a long list goes to every pair of blocks that its own block is part of.
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    pair = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.least(own, o) * F.col("blocks") + F.greatest(own, o)
    )
    dealt = postings.join(broadcast_if_small(long), ["places", "bytes"], "left").select(
        "places",
        "bytes",
        F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pair)).alias("block"),
        "fp",
    )
    key = ["places", "bytes", "block"]
    found = dealt.repartition(*key).sortWithinPartitions(*key).mapInPandas(_link_lists(max_bits), "a long, b long")
    return found.distinct()


def with_component(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``id, row_key, fp, component_id, first`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links; ``first`` tells
    the one (id, text) of a component that stands for it. Null and blank texts
    have fingerprint zero and link like any other. Null ids take part but name
    a component only if it has no other id (then it is null). Rows repeated in
    id and text are one document.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(id_col, text).alias("row_key"),
        text_fingerprint(text, shingle_words).alias("fp"),
    ).checkpoint()
    distinct = rows.groupBy("fp").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "row_key")).alias("least"), F.count(F.lit(1)).alias("copies")
    )
    distinct = distinct.checkpoint()
    roots = connected_components(linked_fingerprints(distinct.select("fp"), max_bits))
    placed = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    placed = placed.checkpoint()
    names = placed.groupBy("component").agg(F.min("least").alias("name"), F.count(F.lit(1)).alias("members"))
    named = join_facts(placed, names, "component", "members").select("fp", "name", "copies")
    return join_facts(rows, named, "fp", "copies").select(
        "id",
        "row_key",
        "fp",
        F.col("name.id").alias("component_id"),
        (F.col("row_key") == F.col("name.row_key")).alias("first"),
    )


def keep_one_per_component(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id."""
    key, turn = free_name(docs, "row_key"), free_name(docs, "row_turn")
    stays = with_component(docs, id_col, text_col).where("first").select(F.col("row_key").alias(key)).distinct()
    kept = docs.withColumn(key, F.xxhash64(id_col, text_col)).join(stays, key, "left_semi")
    repeats = Window.partitionBy(key, id_col).orderBy(key)
    return kept.withColumn(turn, F.row_number().over(repeats)).where(F.col(turn) == 1).select(*docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    hexadecimal = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return with_component(docs).select(F.col("id").alias("doc_id"), hexadecimal.alias("fingerprint"), "component_id")
