"""URL, quality, encoding, search, mixing, licence and chat operators on small made-up rows."""

from __future__ import annotations

import json
import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from linesift.llm import chat, licences, mixing, quality, sentencepiece_fst, threshold_topk, url_filter


def test_url_verdicts(spark):
    urls = {
        "http://shop.NET/x?q=1": ("shop.net", "/x", "net/", "block"),
        "https://m.example.net/en/25#top": ("m.example.net", "/en/25", "example.net/en/", "allow"),
        "https://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "https://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "http://a.org/fr/casino": ("a.org", "/fr/casino", "org/fr/", "allow"),
        "http://x.net?/": ("x.net", "", None, "allow"),
        "http://a.com/casino": ("a.com", "/casino", None, "block"),
        "http://essex.com/free/free-parking": ("essex.com", "/free/free-parking", None, "allow"),
        "http://free.com/Cheap": ("free.com", "/Cheap", None, "block"),
        "no scheme/casino2": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_filter.judge_urls(table).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == list(urls.values())
    assert url_filter.judge_urls(table.limit(0)).count() == 0


def quality_rows(n: int) -> list[tuple]:
    """Made-up documents: good ones are prose, poor ones shout marks."""
    rnd = random.Random(n)
    words = ["river", "stone", "light", "carry", "under", "seven", "green"]
    rows = []
    for i in range(n):
        good = i % 3 > 0
        text = " ".join(rnd.choice(words) + ("" if good else "$$$") for _ in range(rnd.randrange(5, 40)))
        rows.append((i, text, f"s{i % 4}", "en", "x", int(good)))
    return rows


def test_quality_on_held_out_documents(spark):
    rows = quality_rows(300)
    docs = spark.createDataFrame([r[:5] for r in rows] + [(None, None, None, None, None)], "doc_id long, text string, source string, lang string, row string")
    labels = spark.createDataFrame([(r[0], r[5]) for r in rows if r[0] < 150] + [(None, 1), (3, None)], "doc_id long, quality int")
    views = quality.fit_views(docs, labels)
    got = {r["row"]["doc_id"]: r["quality"] for r in quality.with_quality(docs, views).collect()}
    held = [r for r in rows if r[0] >= 150]
    assert sum((got[r[0]] >= 0.5) == bool(r[5]) for r in held) >= 0.97 * len(held)
    assert len(got) == 301
    kept = quality.keep_good_documents(docs, labels.where("quality = 1"))
    assert kept.columns == docs.columns and kept.count() == 301  # one class teaches nothing, so all stay
    assert quality.keep_good_documents(docs.limit(0), labels).count() == 0
    assert quality.keep_good_documents(docs, labels.limit(0)).count() == 301


def test_quality_learns_from_all_unlabelled_documents(spark, monkeypatch):
    rows = quality_rows(1200)
    docs = spark.createDataFrame([r[:4] for r in rows], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(r[0], r[5]) for r in rows if r[0] < 1000], "doc_id long, quality int")
    taught = []
    fit = quality._fit

    def counted(table, view):
        taught.append(table.where("id >= 1000").count())
        return fit(table, view)

    monkeypatch.setattr(quality, "_fit", counted)
    quality.fit_views(docs, labels, fit_rows=200, rounds=1)
    assert taught[:2] == [0, 0] and max(taught) > 100


@pytest.fixture(scope="module")
def transducer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return sentencepiece_fst.load_transducer()


def test_pieces_equal_the_library_and_decode(spark, transducer):
    model = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_fst.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rnd = random.Random(4)
    letters = "aeinorst THE.,!?-=()0123 \n\téüß漢字🎉"
    texts = ["", " ", "  two  spaces ", "    " * 20 + "x", "the end of the line", "\x00"]
    texts += ["".join(rnd.choice(letters) for _ in range(rnd.randrange(80))) for _ in range(400)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "id long, text string")
    rows = sentencepiece_fst.with_pieces(table, transducer, decoded_col="back").collect()
    for row in rows:
        assert row["back"] == row["text"]
        assert row["piece_ids"] == (None if row["text"] is None else library.encode(row["text"]))


def test_unigram_paths_are_the_best_ones(transducer):
    """A made-up unigram model: the path must have the best total score of all segmentations."""
    from sentencepiece import sentencepiece_model_pb2

    rnd = random.Random(6)
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.add_dummy_prefix = False
    proto.normalizer_spec.remove_extra_whitespaces = False
    proto.pieces.add(piece="<unk>", score=0, type=2)
    for piece in ["a", "b", "ab", "ba", "aab", "bb", "abba"]:
        proto.pieces.add(piece=piece, score=-rnd.uniform(1, 4) * len(piece) ** 0.5)
    compiled = sentencepiece_fst.PieceTransducer(proto.SerializeToString())

    def best(word: str) -> float:
        options = [compiled.scores[word[:n]] + best(word[n:]) for n in range(1, 5) if word[:n] in compiled.scores and n <= len(word)]
        return max(options) if word else 0.0

    for _ in range(50):
        word = "".join(rnd.choice("ab") for _ in range(9))
        names = [proto.pieces[i].piece for i in compiled.path(word)]
        assert "".join(names) == word
        assert sum(compiled.scores[n] for n in names) == pytest.approx(best(word))


@pytest.mark.parametrize("seed", range(8))
def test_unigram_ids_equal_the_library(seed):
    """Made-up unigram models with characters that no piece covers."""
    from sentencepiece import sentencepiece_model_pb2

    rnd = random.Random(seed)
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.add_dummy_prefix = bool(seed % 2)
    proto.normalizer_spec.remove_extra_whitespaces = False
    for piece, kind in (("<unk>", 2), ("<s>", 3), ("</s>", 3)):
        proto.pieces.add(piece=piece, score=0, type=kind)
    pieces = {"".join(rnd.choice("abcx") for _ in range(rnd.randrange(1, 5))) for _ in range(12)} | {"\u2581", "\u2581a"}
    for piece in sorted(pieces):
        proto.pieces.add(piece=piece, score=-rnd.uniform(1, 15), type=4 if piece == "abc" else 1)
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    compiled = sentencepiece_fst.PieceTransducer(proto.SerializeToString())
    for _ in range(200):
        text = "".join(rnd.choice("abcxyz 1") for _ in range(rnd.randrange(14)))
        got, want = compiled.encode(text).tolist(), library.encode(text)
        if got != want:  # two paths of one weight: the library adds in single precision, so rounding picks one
            assert sorted(got) == sorted(want), text


def test_existing_piece_columns_are_replaced(spark, transducer):
    table = spark.createDataFrame([("a b", 1, 2)], "text string, Piece_ids int, other int")
    assert sentencepiece_fst.with_pieces(table, transducer).columns == ["text", "other", "piece_ids"]


@pytest.mark.parametrize("block", [threshold_topk.BLOCK_ROWS, 40])
def test_top_k_equals_brute_force(spark, block):
    rnd = random.Random(block)
    rows = [(i, [rnd.uniform(-1, 1) if rnd.random() < 0.7 else 0.0 for _ in range(6)]) for i in range(150)]
    rows += [(i, rows[3][1]) for i in range(150, 170)]  # equal vectors tie
    rows += [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (204, [0.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = threshold_topk.quantised(table, "vec_id", "embedding")
    whole = {r["id"]: r["vector"] for r in vectors.collect()}
    assert set(whole) == {*range(170), 204}
    got = threshold_topk.top_k_by_inner_product(vectors.where("id % 10 = 0 or id = 204"), vectors, 5, block).collect()
    want = []
    for q in [*range(0, 170, 10), 204]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert threshold_topk.top_k_by_inner_product(vectors.limit(0), vectors, 5).count() == 0


def test_long_lists_take_few_looks_at_the_bound():
    assert [*threshold_topk.stretches(200)] == [(0, 32), (32, 96), (96, 200)]
    assert len([*threshold_topk.stretches(threshold_topk.BLOCK_ROWS)]) == 9


@pytest.mark.parametrize("scale", [3, 2**10, 2**28])
def test_top_k_with_repeated_rows_ties_and_large_numbers(spark, scale):
    rnd = random.Random(scale)
    rows = [(i, [scale * rnd.randint(-3, 3) + rnd.randint(0, 1) for _ in range(5)]) for i in range(300)]
    rows += rows[:20] + [(300, [0] * 5), (301, [1]), (302, []), (303, None)]
    vectors = spark.createDataFrame(rows, "id long, vector array<bigint>")
    asked = [(i, v) for i, v in rows if v and i % 60 == 0]
    want = []
    for q, a in {i: v for i, v in asked}.items():
        scores = sorted((-sum(x * y for x, y in zip(a, v, strict=True)), i) for i, v in rows if v and len(v) == len(a) and i != q)
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    queries = spark.createDataFrame(asked, "id long, vector array<bigint>")
    assert sorted(tuple(r) for r in threshold_topk.top_k_by_inner_product(queries, vectors, 5).collect()) == sorted(want)


def water_fill(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Clamp and reshare until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    fixed: dict[str | None, float] = {}
    total = 1.5 * sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        left = total - sum(fixed.values())
        shares = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = [s for s in free if shares[s] > 2 * sizes[s]]
        if not over:
            return fixed | shares
        fixed |= {s: 2.0 * sizes[s] for s in over}


def test_mixing_targets_and_copies(spark):
    rnd = random.Random(8)
    rows = []
    for i in range(3000):
        source = rnd.choice(["a", "a", "a", "a", "B", "é", "z", None])
        rows.append((i, " ".join(["w"] * rnd.randrange(0, 30)), source, "x"))
    rows += [(None, None, "z", "x"), (1, rows[1][1], rows[1][2], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_cut string")
    out = mixing.with_copies(docs).withColumn("size", mixing.word_count(F.col("text")))
    got = out.collect()
    sizes: dict = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = water_fill(sizes)
    assert {r["source"] for r in got} == set(sizes) and len(got) == len(rows)
    for source, target in targets.items():
        mine = [r for r in got if r["source"] == source]
        assert mine[0]["target"] == pytest.approx(target) and mine[0]["source_size"] == sizes[source]
        assert abs(sum(r["copies"] * r["size"] for r in mine) - target) <= 60
        assert max(r["copies"] for r in mine) <= 2
    again = {(r["doc_id"], r["text"]): r["copies"] for r in mixing.with_copies(docs.repartition(7)).collect()}
    assert all(again[r["doc_id"], r["text"]] == r["copies"] for r in got)
    repeated = mixing.repeat_to_mix(docs)
    assert repeated.columns == docs.columns and repeated.count() == sum(r["copies"] for r in got)
    assert mixing.repeat_to_mix(docs.limit(0)).count() == 0


def test_vocabulary_from_a_file(spark, tmp_path):
    # A made-up block list.
    (tmp_path / "terms.txt").write_text("# soft terms\nNews, 1\nsale,1\n\nsale,2\n a,b ,1\nbad.test\n", encoding="utf-8")
    vocabulary = url_filter.read_vocabulary(spark, str(tmp_path / "terms.txt"))
    assert vocabulary == {"news": 1, "sale": 2, "a,b": 1, "bad.test": url_filter.STRICT}
    urls = ["http://x.test/news", "http://x.test/sale", "http://bad.test/", "http://x.test/sales", None, "http://x.test/news/a,b"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge_urls(table, vocabulary=vocabulary).orderBy("page_id").collect()
    assert [r["verdict"] for r in rows] == ["allow", "block", "block", "allow", "allow", "block"]
    assert {r["verdict"] for r in url_filter.judge_urls(table, vocabulary={}).collect()} == {"allow"}
    with pytest.raises(ValueError, match="more than 3"):
        url_filter.read_vocabulary(spark, str(tmp_path / "terms.txt"), max_terms=3)


def test_mixing_targets_of_many_sources(spark):
    rnd = random.Random(9)
    sizes = {f"host{i:04}": rnd.choice([0, 1, 1, 2, 5, 40, 900]) for i in range(700)} | {None: 7}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(water_fill(sizes))


def test_licence_families(spark):
    rnd = random.Random(9)
    words = ["river", "stone", "light", "carry", "under", "the", "a", "of", "work", "free"]
    plain = [" ".join(rnd.choice(words) for _ in range(rnd.randrange(3, 30))) for _ in range(300)]
    stated = {
        "Released under the MIT License.": "MIT",
        "Some words first. Licensed under the Apache License, Version 2.0, as ever.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "All rights reserved.": "proprietary",
        "Licensed under the terms of a custom license": "unknown",
        "This program is licensed under the GNU Affero General Public License, version 3": "AGPL",
        "This work is licensed under the GNU General Public License, version 3": "GPL",
        "Licensed under CC BY 4.0": "CC-BY",
        "Licensed under CC BY-ND 4.0": "CC-BY-ND",
        "Licensed under CC BY-NC-ND 4.0": "CC-BY-NC-ND",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "CC-BY-NC-SA",
        "Released under the ISC License": "ISC",
        "Licensed under the Eclipse Public License, version 2.0": "EPL",
        "# SPDX-License-Identifier: MIT": "MIT",
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL",
        # Made-up licences that differ from a known one in one word.
        "This work is licensed under the GNU Special General Public License, version 3": "unknown",
        "This work is licensed under a Creative Commons Attribution-NoPrinting 4.0 International License": "unknown",
        "Licensed under CC BY-XX 4.0": "unknown",
        "Released under the NIT License": "unknown",
        "Redistribution and use in source and binary forms, with or without modification, are not permitted": "unknown",
        "SPDX-License-Identifier: MIT-0": "unknown",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "unknown",
    }
    docs = [(i, t, "x") for i, t in enumerate(plain)] + [(1000 + i, f"{plain[i]}\n{t}", "x") for i, t in enumerate(stated)]
    table = spark.createDataFrame([*docs, (None, None, None), (5000, "", "x")], "doc_id long, text string, line string")
    got = {(r["doc_id"], r["line"]): r["family"] for r in licences.licence_paragraphs(table).collect()}
    assert got == {(1000 + i, 1): family for i, family in enumerate(stated.values())}


WRAPPED = {
    "GPL": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    "LGPL": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "BSD": """ * Redistribution and use in source and binary
 * forms, with or without modification,
 * are permitted provided that the following
 * conditions are met:""",
}


def test_licence_notices_wrapped_over_lines(spark):
    rnd = random.Random(3)
    words = ["river", "stone", "light", "carry", "under", "the", "a", "of", "work", "free"]
    plain = [" ".join(rnd.choice(words) for _ in range(rnd.randrange(3, 30))) for _ in range(300)]
    docs = list(enumerate(plain))
    docs += [(1000 + i, f"{plain[i]}\n{notice}\n\n{plain[i + 9]}") for i, notice in enumerate(WRAPPED.values())]
    docs += [(2000, "Released under the\n\nMIT License and more")]
    found = licences.licence_paragraphs(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    got = sorted((r["doc_id"], r["line"], r["family"]) for r in found if r["doc_id"] < 2000)
    assert got == [(1000 + i, 1, family) for i, family in enumerate(WRAPPED)]
    assert all("\n" not in r["text"] for r in found if r["doc_id"] == 2000)


def test_ordinary_lines_come_from_whole_texts(spark):
    docs = [(i, "\n".join(f"{i} {line}" for line in range(50))) for i in range(100)] + [(None, None), (200, "All rights reserved")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    places = [int(r["words"][1]) for r in licences.ordinary_lines(table, 1000).collect()]
    assert 800 < len(places) < 1200
    assert all(150 < sum(start <= p < start + 10 for p in places) < 250 for start in range(0, 50, 10))
    assert licences.ordinary_lines(table, 10**6).count() == 5000


def test_licences_of_tables_with_little_text(spark):
    table = spark.createDataFrame([(1, "Released under the MIT License."), (2, None)], "doc_id long, text string")
    assert [(r["doc_id"], r["family"]) for r in licences.licence_paragraphs(table).collect()] == [(1, "MIT")]
    assert licences.licence_paragraphs(table.limit(0)).count() == 0


RECORDS = [
    ({"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}], "id": 4}, [("user", "a"), ("assistant", "b")]),
    ({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}, [("user", "a"), ("assistant", "b")]),
    ({"instruction": "a", "input": "c", "output": "b"}, [("user", "a\n\nc"), ("assistant", "b")]),
    ({"instruction": "a", "input": "", "output": "b"}, [("user", "a"), ("assistant", "b")]),
    ({"system": "s", "prompt": "a", "completion": "b"}, [("system", "s"), ("user", "a"), ("assistant", "b")]),
    ({"prompt": "a"}, None),
    ([], None),
    ({"prompt": "a", "messages": [{"role": "user", "content": "a"}], "answer": "c"}, [("user", "a")]),
    ({"system": "s", "messages": [{"role": "user", "content": "a", "name": "x"}]}, [("system", "s"), ("user", "a")]),
    ({"messages": [{"role": "user", "content": [{"type": "text", "text": "a"}, {"type": "text", "text": "b"}]}]}, [("user", "ab")]),
    ({"messages": []}, []),
    ({"messages": [{"role": "user", "content": None}, {"role": "bot"}]}, [("user", ""), ("assistant", "")]),
    ({"messages": [{"content": "a"}]}, [("", "a")]),
    ({"messages": [{"said": "a"}]}, None),
    ({"messages": "a"}, None),
    ({"question": "a", "answer": "b", "instruction": "c", "prompt": 5}, [("user", "a"), ("assistant", "b")]),
]


def test_layouts_become_turns(spark):
    rows = [(i, json.dumps(r)) for i, (r, _) in enumerate(RECORDS)] + [(98, "{broken"), (99, None)]
    table = spark.createDataFrame(rows, "id long, record string").withColumn("turns", chat.canonical_turns(F.col("record")))
    got = [r["turns"] if not r["turns"] else [(t["role"], t["text"]) for t in r["turns"]] for r in table.orderBy("id").collect()]
    assert got == [*(turns for _, turns in RECORDS), None, None]


def test_formatted_chats_read_back():
    """Made-up texts that contain the format's own marks and escapes."""
    rnd = random.Random(10)
    parts = ["\\", "</turn>", "<turn user>", "\n", "\n</turn>\n", "a", " ", "<turn", '"', "\r", "\\\\"]
    for _ in range(3000):
        texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(7))) for _ in range(rnd.randrange(4))]
        turns = [(rnd.choice(["user", "assistant", 'odd "\n>', ""]), t) for t in texts]
        text, spans = chat.format_turns(turns)
        assert chat.read_turns(text) == turns
        assert [chat.unescape(text[s:e]) for s, e in spans] == [t for r, t in turns if r == "assistant"]


def test_conversation_summary(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (2, None, None, "x"), (2, 5, "assistant", "</turn>"), (2, 5, "assistant", "</turn>")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in chat.chat_summary(table).collect()}
    assert got == {1: (2, 1), 2: (3, 14)}
    assert chat.chat_summary(table.limit(0)).count() == 0
