"""Fixed phrases of a corpus, counted on a dictionary of its repeated chunks.

Texts are cut into chunks at trigger places that depend only on the words there,
so copied passages are cut alike. Each chunk reaches into the next one by as many
words as a phrase can need, and owns the phrases that start before the next chunk
does: every phrase occurrence belongs to exactly one chunk. Equal chunks are stored
once with their frequency and with a short code for every word, and phrases are
counted inside the distinct chunks, weighted by it.

Phrases are counted by length, first as hashes of the codes. A phrase is frequent
only if the two phrases one word shorter inside it are, so each length passes over
what a filter of the last length's frequent phrases rules out. The texts of what is
left are then counted exactly, whatever the filters let pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.llm.byte_words import BLOCK_BYTES, Words, blocks, byte_class, run_hashes, split_words
from linesift.llm.slot_filter import build_filter, may_hold
from linesift.llm.tables import broadcast_if_small
from linesift.operators.ranking import top_n_per_group
from linesift.session import fresh_folder

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2_000
#: A phrase goes when a longer one accounts for this many percent of it.
CONTAINED_PERCENT = 80
SCALE = 2_000_000
#: Parts in which a language's phrases are ranked before they meet.
SHARES = 32
#: One place in so many starts a new chunk.
TRIGGER_EVERY = 64
#: Hashes are summed in parts of at most about so many.
PART_HASHES = 2_000_000

#: Punctuation and line ends.
_BREAKS = byte_class(*[(ord(c), ord(c)) for c in ".,;:!?"], (0x0A, 0x0D))
_WORD = ~(_BREAKS | byte_class((0x20, 0x20), (0x09, 0x09)))
#: Inside chunks, words are followed by a space, or by a line feed where a piece ends.
_PIECE_END = 0x0A
_CHUNK_BREAKS = byte_class((_PIECE_END, _PIECE_END))
_CHUNK_WORD = ~(_CHUNK_BREAKS | byte_class((0x20, 0x20)))


def _chunks(words: Words, overlap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and number of owned phrase starts of every chunk."""
    n = len(words)
    text = words.rows
    new_text = np.ones(n, dtype=bool)
    new_text[1:] = text[1:] != text[:-1]
    trigger = np.zeros(n, dtype=bool)
    runs = run_hashes(words.hashes(), overlap)
    fits = text[: len(runs)] == text[overlap - 1 :][: len(runs)]
    trigger[: len(runs)] = fits & (runs % np.uint64(TRIGGER_EVERY) == 0)
    starts = np.flatnonzero(new_text | trigger)
    nexts = np.append(starts[1:], n)
    goes_on = np.append(~new_text[starts[1:]], False)
    return starts, nexts + np.where(goes_on, overlap, 0), nexts - starts


def _cut_texts(overlap: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in blocks(batch.column("text")):
                words = split_words(batch.column("text")[first:last], _WORD, _BREAKS)
                if len(words):
                    start, end, own = _chunks(words, overlap)
                    words.data[words.cuts[1:][_piece_ends(words)] - 1] = _PIECE_END
                    lang = batch.column("lang")[first:last].take(pa.array(words.rows[start]))
                    yield pa.RecordBatch.from_arrays(
                        [lang, words.texts(start, end).cast(pa.string()), pa.array(own, pa.int32())], ["lang", "chunk", "own"]
                    )

    return cut


def _piece_ends(words: Words) -> np.ndarray:
    """Whether each word is the last of its piece."""
    return np.append(words.pieces[1:] != words.pieces[:-1], True)[: len(words)]


def _add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks with 32 bits per word: 31 of its hash, and the lowest set where a piece ends."""
    for batch in batches:
        words = split_words(batch.column("chunk"), _CHUNK_WORD, _CHUNK_BREAKS)
        codes = (words.hashes() >> np.uint64(33) << np.uint64(1)).astype(np.uint32) | _piece_ends(words)
        cuts = np.searchsorted(words.rows, np.arange(len(batch) + 1))
        yield pa.RecordBatch.from_arrays([*batch.columns, _packed(codes, cuts)], [*batch.schema.names, "codes"])


def _packed(numbers: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of ``numbers``, as one binary value between every two ``cuts``."""
    offsets = (cuts * numbers.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(numbers)])


def _unpacked(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed ones, and how many each row holds."""
    parts = [np.frombuffer(x.buffers()[1], np.int32)[x.offset : x.offset + len(x) + 1] for x in column.chunks if len(x)]
    held = [np.frombuffer(x.buffers()[2] or b"", np.uint8) for x in column.chunks if len(x)]
    data = [x[cuts[0] : cuts[-1]] for x, cuts in zip(held, parts, strict=True)]
    size = np.dtype(dtype).itemsize
    return np.concatenate(data).view(dtype), np.concatenate([np.diff(cuts) for cuts in parts]) // size


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each distinct key stands first, the keys in order and the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return order[heads], keys[heads], np.add.reduceat(counts[order], heads) if len(keys) else counts


class _Chunks:
    """The word codes of some chunks, and where phrases that the chunks own start."""

    def __init__(self, table: pa.Table) -> None:
        self.table = table
        codes, sizes = _unpacked(table["codes"], np.uint32)
        self.rows = np.repeat(np.arange(len(sizes)), sizes)
        self.codes = (codes >> 1).astype(np.uint64)
        self.ends = (codes & 1).astype(bool)
        self.owned = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < table["own"].to_numpy()[self.rows]
        self.times = table["times"].to_numpy()
        self.langs = table["lang"].combine_chunks().dictionary_encode()
        self.lang = _lang_hashes(self.langs.dictionary)[self.langs.indices.to_numpy()][self.rows]

    def keys(self, n: int, words: np.ndarray | None = None) -> np.ndarray:
        """A hash of the language and the ``n`` words from each word on, by their codes or the given numbers."""
        runs = run_hashes(self.codes if words is None else words, n)
        return runs ^ self.lang[: len(runs)]

    def starts(self, n: int, fits: np.ndarray) -> np.ndarray:
        """Where owned phrases of ``n`` words start, of those that ``fits``."""
        whole = fits & self.owned[: len(fits)]
        for i in range(n - 1):
            whole &= ~self.ends[i : i + len(fits)]
        return np.flatnonzero(whole)


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    """A number for every language that is the same in all tasks."""
    digests = [blake2b(x.encode("utf-8", "surrogatepass"), digest_size=8).digest() for x in langs.to_pylist()]
    return np.frombuffer(b"".join(digests), dtype=np.uint64)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunks]:
    """Batches in larger lots: the more chunks are counted together, the fewer counts leave the task."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= 5 * BLOCK_BYTES:
            yield _Chunks(pa.Table.from_batches(held))
            held, size = [], 0
    if size:
        yield _Chunks(pa.Table.from_batches(held))


def _count_hashes(n: int, shorter, bits: int, min_count: int):
    """Counts per hash of ``n`` words, where both runs one word shorter are in the filter ``shorter``.

    The first ``bits`` bits of a hash name its part, the next 32 go with the count
    into a packed row per part. Counts stop at ``min_count``, as only that is asked.
    """
    small = np.min_scalar_type(min_count)
    bounds = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _gathered(batches):
            fits = np.ones(max(0, len(chunks.codes) - n + 1), dtype=bool)
            if shorter is not None:
                known = may_hold(shorter.value, chunks.keys(n - 1))
                fits = known[:-1] & known[1:]
            at = chunks.starts(n, fits)
            _, keys, counts = _sums(chunks.keys(n)[at], chunks.times[chunks.rows[at]])
            cuts = np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])
            rest = (keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
            counts = np.minimum(counts, min_count).astype(small)
            part = pa.array(np.arange(1 << bits), pa.int32())
            yield pa.RecordBatch.from_arrays([part, _packed(rest, cuts), _packed(counts, cuts)], ["part", "hashes", "counts"])

    return count


def _frequent_hashes(bits: int, min_count: int):
    """The hashes of one part whose counts add up to ``min_count``; bits that did not travel are zero."""

    def frequent(key: tuple[pa.Scalar, ...], part: pa.Table) -> pa.Table:
        rest, counts = _unpacked(part["hashes"], np.uint32)[0], _unpacked(part["counts"], np.min_scalar_type(min_count))[0]
        _, rest, counts = _sums(rest, counts.astype(np.int64))
        hashes = rest[counts >= min_count].astype(np.uint64) << np.uint64(32 - bits)
        return pa.table({"hash": (hashes | np.uint64(key[0].as_py() << (64 - bits))).view(np.int64)})

    return frequent


def _count_texts(filters: list, bits: int):
    """Counts of the phrases that the filters, one per number of words, let pass.

    Phrases are dealt into ``2**bits`` parts by their hash. A language's phrases of
    one part travel in one row, a line each, and so do their counts.
    """
    parts = np.uint64(1 << bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _gathered(batches):
            words = split_words(chunks.table["chunk"].combine_chunks(), _CHUNK_WORD)
            hashes = words.hashes()
            for n, frequent in enumerate(filters, 1):
                at = chunks.starts(n, may_hold(frequent.value, chunks.keys(n)))
                first, keys, counts = _sums(chunks.keys(n, hashes)[at], chunks.times[chunks.rows[at]])
                at = at[first]
                langs = chunks.langs.dictionary.take(chunks.langs.indices.take(pa.array(chunks.rows[at])))
                phrases = words.texts(at, at + n).cast(pa.string())
                part = pa.array((keys % parts).astype(np.int32))
                counted = pa.table([part, langs, phrases, pa.array(counts).cast(pa.string())], ["part", "lang", "phrases", "counts"])
                lists = counted.group_by(["part", "lang"], use_threads=False).aggregate([("phrases", "list"), ("counts", "list")])
                lines = [pc.binary_join(lists[f"{name}_list"], "\n") for name in ("phrases", "counts")]
                yield from pa.table([lists["part"], lists["lang"], *lines], counted.schema.names).to_batches()

    return count


def _frequent_texts(min_count: int):
    """The phrases of one part that occur ``min_count`` times, with their counts."""

    def frequent(part: pa.Table) -> pa.Table:
        phrases, counts = (pc.split_pattern(part[name].combine_chunks(), "\n") for name in ("phrases", "counts"))
        langs = part["lang"].take(pc.list_parent_indices(phrases))
        counted = pa.table([langs, phrases.flatten(), counts.flatten().cast(pa.int64())], ["lang", "phrase", "n"])
        sums = counted.group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
        return sums.rename_columns(["lang", "phrase", "f"]).filter(pc.field("f") >= min_count)

    return frequent


def chunk_dictionary(docs: DataFrame, text_col: str, lang_col: str, max_words: int) -> DataFrame:
    """Distinct chunks with their frequency: ``lang, chunk, own, times, codes``, stored in the shared folder."""
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text")
    ).where("text is not null")
    cut = texts.mapInArrow(_cut_texts(max_words - 1), "lang string, chunk string, own int")
    path = fresh_folder(docs.sparkSession, "phrase-chunks")
    distinct = cut.groupBy("lang", "chunk", "own").agg(F.count(F.lit(1)).alias("times"))
    distinct.mapInArrow(_add_codes, "lang string, chunk string, own int, times long, codes binary").write.parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.parquet(path)


def frequent_phrases(chunks: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """``lang, phrase, words, f`` of every phrase of up to ``max_words`` words that occurs ``min_count`` times."""
    filters: list = []
    bits = ((chunks.agg(F.sum("own")).first()[0] or 0) // PART_HASHES).bit_length()
    coded = chunks.select("lang", "own", "times", "codes")
    for n in range(1, max_words + 1):
        count = _count_hashes(n, filters[-1] if filters else None, bits, min_count)
        counted = coded.mapInArrow(count, "part int, hashes binary, counts binary")
        frequent = counted.groupBy("part").applyInArrow(_frequent_hashes(bits, min_count), "hash long")
        filters.append(chunks.sparkSession.sparkContext.broadcast(build_filter(frequent)))
    counted = chunks.mapInArrow(_count_texts(filters, bits), "part int, lang string, phrases string, counts string")
    found = counted.groupBy("part").applyInArrow(_frequent_texts(min_count), "lang string, phrase string, f long")
    return found.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "f").checkpoint()


def mine_phrases(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    top: int = TOP,
    contained_percent: int = CONTAINED_PERCENT,
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase. It is cut in two where the parts are least bound to
    each other; they occur ``l`` and ``r`` times, and ``score`` is
    ``a / ((l + r) / 2)`` in millionths, rounded down. ``n`` counts all words of
    the language. Phrases that a longer one accounts for are left out. Null
    texts count as empty and a null language as ``und``; repeated rows count
    each time. Tables without a phrase frequent enough give no rows.
    """
    if max_words < 2:
        raise ValueError("a phrase has at least two words")
    chunks = chunk_dictionary(docs, text_col, lang_col, max_words)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("total"))
    found = frequent_phrases(chunks, max_words, min_count)
    phrases = found.where("words > 1")
    w = F.split("phrase", " ")

    def joined(start, size):
        return F.array_join(F.slice(w, start, size), " ")

    cut = phrases.select("lang", "phrase", "words", "f", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    parts = cut.select(
        "lang", "phrase", "f", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("right")
    )
    counts = broadcast_if_small(found.select("lang", "phrase", "f"))
    left, right = counts.toDF("lang", "left", "l"), counts.toDF("lang", "right", "r")
    wide = "decimal(38, 0)"
    score = F.expr(f"cast(f as decimal(20, 0)) * {SCALE} div (cast(l as {wide}) + r)")
    scored = (
        parts.join(left, ["lang", "left"])
        .join(right, ["lang", "right"])
        .groupBy("lang", "phrase", F.col("f").alias("a"))
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )

    # Every shorter phrase inside a longer one, with the count of its most frequent such home.
    spans = F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")
    inside = (
        found.where("words > 2")
        .select("phrase", "lang", "words", "f", spans)
        .select("phrase", "lang", "f", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("from"))
        .select("lang", joined(F.col("from"), F.col("size")).alias("phrase"), "f")
        .groupBy("lang", "phrase")
        .agg(F.max("f").alias("longer"))
    )
    accounted = F.expr(f"cast(longer as {wide}) * 100 >= cast(a as {wide}) * {contained_percent}")
    kept = scored.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(accounted, F.lit(False)))
    best = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # The best of each share come first, so that one language never fills a task.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = best.withColumn("share", F.pmod(F.hash("phrase"), F.lit(SHARES)))
    ranked = top_n_per_group(top_n_per_group(shares, ["lang", "share"], order, top), ["lang"], order, top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most strongly bound phrases of each language of the documents."""
    return mine_phrases(spark.read.parquet(f"{data_dir}/documents.parquet").select("text", "lang"))
