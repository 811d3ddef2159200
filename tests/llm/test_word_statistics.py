"""Phrase mining, importance resampling and benchmark leaks against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from linesift.llm import benchmark_leaks, collocations, importance
from linesift.llm.byte_words import split_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def made_up_texts(seed: int, n: int) -> list[str | None]:
    rnd = random.Random(seed)
    vocabulary = ["ab", "Ab", "c", "Übung", "漢字", "x1", "the", "of", "end"]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "-", " ", ";x"]
    texts = ["".join(rnd.choice(vocabulary) + rnd.choice(marks) for _ in range(rnd.randrange(60))) for _ in range(n)]
    return [*texts, *texts[:5], None, "", " ", ".", "é" * 90 + " " + "z" * 700, "the of " * 3000]


def test_words_of_slices_and_text_ends():
    texts = pa.array(["skipped", "aB c", "d", None, "", "É f"])[1:]
    words = split_words(texts)
    assert words.texts(np.arange(5), np.arange(1, 6)).to_pylist() == ["ab", "c", "d", "É", "f"]
    assert words.rows.tolist() == [0, 0, 1, 4, 4]
    assert len(set(words.hashes().tolist())) == 5
    assert len(split_words(texts[:0])) == 0


@pytest.mark.parametrize("max_words", [1, 3])
def test_feature_checksums(max_words):
    texts = made_up_texts(1, 40)
    found, rows, n_words = importance.feature_buckets(pa.array(texts), max_words, 1 << 32)
    for row, text in enumerate(texts):
        words = words_of(text)
        spans = [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
        assert Counter(found[rows == row].tolist()) == Counter(zlib.crc32(s.encode()) for s in spans)
        assert n_words[row] == len(words)


def test_importance_order(spark):
    texts = made_up_texts(2, 150)
    target = ["the end of the end", "Übung", None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r["id"]: tuple(r)[1:] for r in importance.draw_order(docs, goal, buckets=50).collect()}

    def buckets(text):
        return [zlib.crc32(w.encode()) % 50 for w in words_of(text)]

    s = Counter(b for t in texts for b in buckets(t))
    t = Counter(b for x in target for b in buckets(x))
    gain = [
        math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)
    ]
    want = {}
    for i, text in enumerate(texts):
        found = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    eligible = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][2], i))
    drawn = eligible[: len(eligible) // 10]
    assert got == {i: (*v, drawn.index(i) + 1 if i in drawn else None) for i, v in want.items()}
    kept = importance.resample(docs, goal, buckets=50)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(drawn)
    assert importance.draw_order(docs.limit(0), goal).count() == 0
    assert importance.draw_order(docs, goal.limit(0), percent=100).where("rank is not null").count() == len(eligible)


def test_benchmark_leaks(spark):
    rnd = random.Random(3)
    texts = made_up_texts(3, 60)
    long = [" ".join(rnd.choice("abcdefghij") for _ in range(40)) for _ in range(6)]
    items = {i: t for i, t in enumerate([*long, long[0][:50] + " k l", "c ab", "X1", "the of " * 20, "", None, "a b c d e f g"])}
    for text in long:  # made-up documents with whole items, parts long enough and parts one word too short
        w = text.split()
        texts += ["q " + text + " q", "q. " + "-".join(w[5:15]).upper() + " q", " ".join(w[7:16]), " ".join(w[:12] + ["q"] + w[20:33])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    bench = spark.createDataFrame([*items.items(), (None, long[1]), (2, long[2])], "item_id long, text string")
    got = {r["id"]: tuple(r)[1:] for r in benchmark_leaks.find_leaks(docs, bench).collect()}

    windows: dict[tuple, set] = {}
    for item, text in items.items():
        w = words_of(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    for i, text in enumerate(texts):
        w = words_of(text)
        hit, found = set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if owners := windows.get(tuple(w[at : at + size])):
                    hit |= set(range(at, at + size))
                    found |= owners
        assert got[i] == (len(w), len(hit), sorted(found)), text
    clean = benchmark_leaks.drop_leaks(docs, bench)
    assert clean.columns == docs.columns and clean.count() == sum(not v[1] for v in got.values())
    assert benchmark_leaks.find_leaks(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert benchmark_leaks.find_leaks(docs.limit(0), bench).count() == 0


def brute_phrases(rows, max_words, min_count, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(w)
            counts.update((lang or "und", *w[i : i + n]) for n in range(1, max_words + 1) for i in range(len(w) - n + 1))
    out = []
    for lang in totals:
        mine = {p[1:]: f for p, f in counts.items() if p[0] == lang and len(p) > 2 and f >= min_count}
        scored = []
        for p, a in mine.items():
            longer = [f for q, f in mine.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * f >= 80 * a for f in longer):
                continue
            cuts = [(2000000 * a // (counts[lang, *p[:k]] + counts[lang, *p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), counts[lang, *p[:k]], counts[lang, *p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_phrases(spark, monkeypatch):
    monkeypatch.setattr(collocations, "TRIGGER_EVERY", 3)
    monkeypatch.setattr(collocations, "PART_HASHES", 500)
    rnd = random.Random(5)
    rows = [(t, rnd.choice(["de", "DE", "en", None])) for t in made_up_texts(5, 300)]
    docs = spark.createDataFrame([(t, lang, 0) for t, lang in rows], "text string, lang string, phrase int")
    for min_count, top in ((5, 40), (30, 2000)):
        got = sorted(tuple(r) for r in collocations.mine_phrases(docs, min_count=min_count, top=top).collect())
        assert got == brute_phrases(rows, 4, min_count, top) and got
    assert collocations.mine_phrases(docs.limit(0)).count() == 0


def test_short_sentences_share_chunks(spark):
    texts = [(" ".join(f"a{i} b{i} c{i}." for i in range(at, at + 500)), "en") for at in (0, 500)]
    chunks = collocations.chunk_dictionary(spark.createDataFrame(texts, "text string, lang string"), "text", "lang", 4)
    own = [r.own for r in chunks.select("own").collect()]
    assert sum(own) == 3000 and len(own) < 300


def test_phrase_counts_share_rows():
    texts = [(t, lang) for t in made_up_texts(6, 200) if t for lang in ("de", "en")]
    batch = pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*texts, strict=True)], ["text", "lang"])
    chunks = pa.Table.from_batches(collocations._cut_texts(2)([batch]))
    coded = collocations._add_codes(chunks.append_column("times", pa.array([1] * len(chunks))).to_batches())
    everything = SimpleNamespace(value=np.full(1 << 21, 2**64 - 1, dtype=np.uint64))
    rows = pa.Table.from_batches(collocations._count_texts([everything] * 3, 2)(coded))
    assert len(rows) <= 3 * 4 * 2  # lengths, parts, languages
    found = {}
    for part in range(4):
        for r in collocations._frequent_texts(30)(rows.filter(pc.field("part") == part)).to_pylist():
            assert found.setdefault((r["lang"], *r["phrase"].split(" ")), r["f"]) == r["f"]
    counts = Counter()
    for text, lang in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text.translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            counts.update((lang, *w[i : i + n]) for n in range(1, 4) for i in range(len(w) - n + 1))
    assert found == {phrase: f for phrase, f in counts.items() if f >= 30}
