"""Document fingerprints by winnowing.

A text becomes words (single characters in scripts written without spaces),
every run of ``k`` words becomes a hash, and of every ``window`` neighbouring
hashes the smallest is kept, the rightmost where several are smallest. Two
texts that share a run of at least ``k + window - 1`` words therefore share a
kept hash, while only about ``2 / (window + 1)`` of all hashes are stored.

All steps are SQL array functions over one row, so a text never leaves the JVM
and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.llm.tables import free_name

K_WORDS = 5
WINDOW = 4

#: Blocks of scripts without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
WORD = rf"[^\s{UNSPACED}]+|[{UNSPACED}]"


def with_fingerprint(
    df: DataFrame, text_col: str, out_col: str = "fingerprint", k: int = K_WORDS, window: int = WINDOW
) -> DataFrame:
    """Add ``out_col``: struct of ``hashes`` and their word ``positions`` (from 0), in text order.

    Texts of fewer than ``k`` words have one hash over all their words. Null,
    empty and blank texts have an empty fingerprint. Equal texts have equal
    fingerprints. Other columns pass through whatever their names.
    """
    words, grams, kept = (free_name(df, c) for c in ("word_hashes", "gram_hashes", "kept_places"))
    found = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD), F.lit(0))
    hashed = df.withColumn(words, F.transform(found, lambda w: F.xxhash64(w)))

    # Latest run first: the first smallest hash of a window is then the rightmost in the text.
    w = F.col(words)
    runs = F.transform(
        F.sequence(F.size(w) - k, F.lit(0), F.lit(-1)), lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(k)])
    )
    none = F.array().cast("array<bigint>")
    rolled = hashed.withColumn(
        grams, F.when(F.size(w) >= k, runs).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(none)
    )

    g = F.col(grams)

    def smallest(i: Column) -> Column:
        near = F.slice(g, i, window)
        return (i + F.array_position(near, F.array_min(near)) - 1).cast("int")

    starts = F.sequence(F.lit(1), F.greatest(F.size(g) - window + 1, F.lit(1)))
    places = F.when(F.size(g) > 0, F.reverse(F.array_distinct(F.transform(starts, smallest))))
    picked = rolled.withColumn(kept, F.coalesce(places, F.array().cast("array<int>")))

    p = F.col(kept)
    return picked.withColumn(
        out_col,
        F.struct(
            F.transform(p, lambda i: F.get(g, i - 1)).alias("hashes"),
            F.transform(p, lambda i: F.size(g) - i).alias("positions"),
        ),
    ).drop(words, grams, kept)


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes of two fingerprints, 0 to 1; two empty fingerprints are alike."""
    every = F.size(F.array_union(a["hashes"], b["hashes"]))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a["hashes"], b["hashes"])) / every)


def fingerprint_digest(fingerprint: Column) -> Column:
    """A short text that is equal for equal fingerprints: 32 hexadecimal digits."""
    halves = [F.lower(F.lpad(F.hex(F.xxhash64(*x, fingerprint)), 16, "0")) for x in ([], [F.lit(1)])]
    return F.concat(*halves)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` and fingerprint of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_fingerprint(docs, "text").drop("text")
