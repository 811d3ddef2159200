"""Line, fingerprint and near-duplicate operators against plain Python on small made-up rows."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from linesift.llm import near_lines, simhash, winnowing
from linesift.llm.components import connected_components
from linesift.llm.tables import join_facts

DOCS = "doc_id long, text string, source string, removed_id string, row_key int"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def without_repeats(docs: list[tuple[int, str]]) -> dict[int, str]:
    """Brute force: a line goes if any earlier line is within one edit (equal, for short lines)."""
    seen: list[str] = []
    kept = {}
    for doc_id, text in sorted(docs):
        lines = []
        for line in text.split("\n"):
            bare = line.strip(" ")
            near = any(
                bare == s or (min(len(bare), len(s)) >= near_lines.MIN_NEAR_CHARS and distance(bare, s) <= 1) for s in seen
            )
            if not (bare and near):
                lines.append(line)
            if bare:
                seen.append(bare)
        kept[doc_id] = "\n".join(lines)
    return kept


def edited(rnd: random.Random, line: str, edits: int) -> str:
    for _ in range(edits):
        at = rnd.randrange(len(line))
        line = rnd.choice([line[:at] + line[at + 1 :], line[:at] + "ß" + line[at:], line[:at] + "語" + line[at + 1 :]])
    return line


def test_repeated_lines_match_brute_force(spark):
    rnd = random.Random(5)
    words = ["alpha", "beta", "été", "delta", "omega", "aa", "aaa"]
    base = [" ".join(rnd.choice(words) for _ in range(rnd.randrange(1, 9))) for _ in range(25)]
    docs = []
    for doc_id in range(40):
        lines = [edited(rnd, rnd.choice(base), rnd.choice([0, 0, 1, 2])) for _ in range(rnd.randrange(1, 6))]
        docs.append((doc_id, "\n".join(rnd.choice([x, x, "", f" {x}"]) for x in lines)))
    table = spark.createDataFrame([(*d, "s", "x", 1) for d in docs], DOCS)
    got = {r["doc_id"]: r["text"] for r in near_lines.dedup_lines(table).collect()}
    assert got == without_repeats(docs)


def test_repeated_lines_odd_rows(spark):
    rows = [
        (1, "same line of text here\nown", "a", None, None),
        (1, "same line of text here\nown", "a", None, None),
        (None, None, None, None, None),
        (2, "", "b", "x", 1),
        (3, "same line of text hare\n\n\nnew", "b", "x", 1),
    ]
    out = near_lines.dedup_lines(spark.createDataFrame(rows, DOCS), removed_col="gone")
    assert out.columns == [*(f.split()[0] for f in DOCS.split(", ")), "gone"]
    got = sorted(((r["doc_id"], r["text"], r["gone"]) for r in out.collect()), key=repr)
    same = (1, "same line of text here\nown", [])
    assert got == sorted([same, same, (2, "", []), (3, "\n\nnew", [0]), (None, None, [])], key=repr)
    assert near_lines.dedup_lines(spark.createDataFrame([], DOCS)).count() == 0


def naive_fingerprint(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "a b c d", "A b\tc  d É e f g", "x " * 50 + "y", "a b c d e f"])
def test_text_fingerprint(text):
    assert simhash.fingerprint(text) == naive_fingerprint(text)


def components_by_force(values: dict[int, int], near) -> dict[int, int]:
    found = {}
    for start in sorted(values):
        if start in found:
            continue
        todo = [start]
        while todo:
            x = todo.pop()
            if x not in found:
                found[x] = start
                todo += [y for y in values if y not in found and near(values[x], values[y])]
    return found


@pytest.mark.parametrize("block", [simhash.LIST_BLOCK, 3])
def test_linked_fingerprints_match_brute_force(spark, monkeypatch, block):
    """Also with lists so short that they are cut into blocks."""
    monkeypatch.setattr(simhash, "LIST_BLOCK", block)
    monkeypatch.setattr(simhash, "MEASURED", 1)
    rnd = random.Random(3)
    values = [rnd.getrandbits(64) for _ in range(30)]
    for _ in range(300):
        value = rnd.choice(values)
        for bit in rnd.sample(range(64), rnd.randrange(1, 8)):
            value ^= 1 << bit
        values.append(value)
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"))
    got = {v: v for v in signed} | {r["node"]: r["component"] for r in connected_components(links).collect()}
    mask = (1 << 64) - 1
    assert got == components_by_force({v: v for v in signed}, lambda a, b: ((a ^ b) & mask).bit_count() <= 4)


def test_components_of_a_long_chain(spark):
    edges = [(i + 1, i) for i in range(200)] + [(500, 501), (501, 500), (7, 7)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == dict.fromkeys(range(201), 0) | {500: 500, 501: 500}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    rnd = random.Random(1)
    long = " ".join(f"w{rnd.randrange(900)}" for _ in range(400))
    rows = [
        (4, long, "a", "x", 1),
        (2, long + " tail", "b", "x", 1),
        (9, "something else entirely, written once", "b", "x", 1),
        (9, "something else entirely, written once", "b", "x", 1),
        (None, None, None, None, None),
        (None, "a text without an id but with words", None, None, None),
    ]
    table = spark.createDataFrame(rows, DOCS)
    kept = simhash.keep_one_per_component(table)
    assert kept.columns == table.columns
    assert sorted((r["doc_id"] or -1, r["text"] or "") for r in kept.collect()) == [
        (-1, ""), (-1, "a text without an id but with words"), (2, long + " tail"), (9, rows[2][1])
    ]
    assert simhash.keep_one_per_component(table.limit(0)).count() == 0


def test_component_of_every_document(spark):
    rnd = random.Random(5)
    base = [[f"w{rnd.randrange(50)}" for _ in range(60)] for _ in range(6)]
    texts = [None, "", " \t", "One two", "one TWO"]
    for words in base * 6:
        changed = list(words)
        if rnd.random() < 0.7:
            changed[rnd.randrange(60)] = "new"
        texts.append(" ".join(changed))
    rows = [(i * 7 % 1000, t) for i, t in enumerate(texts)]
    got = simhash.with_component(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {i: naive_fingerprint(t or "") for i, t in rows}
    assert {r["id"]: r["fp"] % (1 << 64) for r in got} == prints
    want = components_by_force(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert {r["id"]: r["component_id"] for r in got} == want and len(got) == len(rows)


@pytest.mark.parametrize("crowd", [0, 3, 100])
def test_facts_of_crowded_keys(spark, crowd):
    rows = [(k, i) for k in range(6) for i in range(k)]
    facts = [(k, f"name {k}", k) for k in range(6)]
    tables = spark.createDataFrame(rows, "k long, i long"), spark.createDataFrame(facts, "k long, name string, held long")
    got = join_facts(*tables, "k", "held", crowd)
    assert got.columns == ["k", "i", "name"]
    assert sorted(map(tuple, got.collect())) == sorted((k, i, f"name {k}") for k, i in rows)


def test_winnowing_positions_and_guarantee(spark):
    rnd = random.Random(2)
    texts = [" ".join(rnd.choice("abc") for _ in range(rnd.randrange(0, 40))) for _ in range(60)] + [None, "", "漢字かな交じり文です"]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, word_hashes string")
    k, window = 3, 4
    rows = winnowing.with_fingerprint(table, "text", "fp", k, window).collect()
    every = winnowing.with_fingerprint(table, "text", "fp", k, 1)  # a window of one keeps every run
    hashes = {r["id"]: r["fp"]["hashes"] for r in every.collect()}
    for row in rows:
        h = hashes[row["id"]]
        starts = range(max(1, len(h) - window + 1)) if h else []
        want = sorted({max(range(s, min(s + window, len(h))), key=lambda i: (-h[i], i)) for s in starts})
        assert row["fp"]["positions"] == want
        assert row["fp"]["hashes"] == [h[i] for i in want]
        assert row["word_hashes"] == "x"
    assert len(hashes[len(texts) - 1]) == 8


def test_likeness(spark):
    rows = [("a b c d e f g h", "a b c d e f g h"), ("a b c d e f g", "z y x w v u"), (None, "")]
    table = winnowing.with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "fa")
    table = winnowing.with_fingerprint(table, "b", "fb")
    got = table.select(winnowing.likeness(F.col("fa"), F.col("fb")).alias("x"), winnowing.fingerprint_digest(F.col("fa")).alias("d"))
    assert [r["x"] for r in got.collect()] == [1.0, 0.0, 1.0]
    assert all(len(r["d"]) == 32 for r in got.collect())
