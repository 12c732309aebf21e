"""Corpus operators on small tables made up here, against plain restatements of their rules."""

from __future__ import annotations

import gc
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm import decontamination, fertility, licenses, line_dedup, ngram_join, packing, pii, placement, queries, repeated_text, toxicity
from podium.llm.encoding import WordEncoder

WORDS = [f"word{i}" for i in range(400)]
BASE = " ".join(WORDS[:200])
#: Invented texts: a text, an exact and a near copy, odd rows and a long one.
TEXTS = [BASE, BASE, BASE.replace("word100", "other"), None, "", "  \n ", "one two", "One TWO", "caf\u00e9 \u4f60\u597d \U0001f469", "\n".join(["same line here"] * 3), " ".join(WORDS * 12)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "made up") for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, shard string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def test_near_copies_share_a_component(docs, empty):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(docs).collect()}
    assert [found[i][1] for i in range(len(TEXTS))] == [0, 0, 0, 3, 4, 5, 6, 6, 8, 9, 10]
    assert [found[i][0] for i in (0, 3, 4, 5, 6, 8)] == [196, 0, 0, 0, 1, 1]
    assert ngram_join.similar_documents(empty).count() == 0


def test_long_texts_are_read_only_for_near_copies(spark):
    # made-up words: a near copy of a long text, and one that shares two thirds of it
    words = [f"w{i}" for i in range(3000)]
    texts = [words, words[:2900], words[:2000] + [f"x{i}" for i in range(1000)], words[:30]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = ngram_join._beginnings(docs, np.zeros(ngram_join.SKETCH_SIZE, np.int64))
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "a long, b long")
    assert [tuple(r) for r in ngram_join._few_differences(pairs, sets).collect()] == [(0, 1)]
    assert {r["doc_id"]: r["component_id"] for r in ngram_join.similar_documents(docs).collect()} == {0: 0, 1: 0, 2: 2, 3: 3}


def test_a_passage_found_everywhere_does_not_make_subsets(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = [f"{words('common', 64)} {words(f'own{k}x', 100)}" for k in range(300)] + [words("common", 64)] + [words(f"short{k}x", 60) for k in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = ngram_join._beginnings(docs, ngram_join._sketch(ngram_join._summaries(docs)))
    assert ngram_join._boundary(sets) == 0


def test_packing_places_every_token_once(docs, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(docs, capacity=256).collect()
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        mine = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["start"] for r in mine] == list(range(0, len(ids), 256))
        for r in mine:
            part = ids[r["start"] : r["start"] + r["length"]]
            assert len(part) == r["length"] and r["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 256
    assert packing.pack_documents(empty).count() == 0


def test_workers_keep_no_words_after_packing(spark, docs):
    packing.pack_documents(docs).collect()

    def count(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(isinstance(x, WordEncoder) and x._uncased for x in gc.get_objects())]})

    assert {r["n"] for r in spark.range(0, 16, 1, 16).mapInArrow(count, "n long").collect()} == {0}


def test_benchmark_windows(spark, docs, empty):
    items = spark.createDataFrame([(1, " ".join(WORDS[50:70]).upper()), (2, "One two"), (3, None), (4, "!"), (5, " ".join(WORDS[60:80])), (6, "caf\u00c9")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_items(docs, items).collect()}
    assert (found[0]["n_words"], found[0]["n_hit"], sorted(found[0]["item_ids"])) == (200, 30, [1, 5])
    assert (found[7]["n_hit"], found[7]["item_ids"]) == (2, [2])
    assert (found[8]["n_hit"], found[3]["n_words"]) == (0, 0)
    assert len(found) == len(TEXTS)
    assert decontamination.find_items(docs, items.where("item_id < 0")).where("n_hit > 0").count() == 0
    assert decontamination.find_items(empty, items).count() == 0


def test_line_dedup_keeps_the_first(docs, empty):
    rows = {r["doc_id"]: r for r in line_dedup.cut_lines(docs).collect()}
    assert [rows[i]["text"] for i in (0, 1, 3, 5, 9)] == [BASE, "", None, "  \n ", "same line here"]
    assert rows[2]["text"] == "" and rows[10]["n_cut"] == 0
    assert line_dedup.cut_lines(empty).count() == 0


def _line_similarity(x: str, y: str) -> float:
    x, y = ({t[i : i + line_dedup.SHINGLE] for i in range(len(t) - line_dedup.SHINGLE + 1)} for t in (x, y))
    return len(x & y) / len(x | y)


def test_near_copies_within_a_family_of_half_alike_lines(spark):
    # made-up boilerplate: one frame before varying codes, and for every line a copy with another end
    frame = ("this notice about the delivery of your parcel comes from an office in charge; quickly check whether name, street and town "
             "below match what you gave us, or write back within five working days using only code ")
    code = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    lines = [frame + code(i)[:37] for i in range(300)] + [frame + code(i)[:18] + code(-1 - i)[:19] for i in range(300)]
    assert _line_similarity(lines[0], lines[1]) < 0.78 and _line_similarity(lines[0], lines[300]) > 0.82
    rows = line_dedup.cut_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    cut = {r["doc_id"] for r in rows if r["n_cut"]}
    assert min(cut) >= 300 and len(cut) >= 297


def test_lines_left_apart_meet_without_pairs_that_are_not_alike(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SLICE", 16)
    # made-up long lines: one frame with ends of their own, too different for a link, and a near copy of one line
    noise = lambda i: "".join(hashlib.sha256(f"{i} {k}".encode()).hexdigest() for k in range(8))
    lines = [noise(-1)[:415] + noise(i)[:65] for i in range(60)]
    lines.append(lines[5][:-20] + noise(99)[:20])
    assert 0.75 < _line_similarity(lines[5], lines[6]) < 0.79 and _line_similarity(lines[5], lines[60]) > 0.9
    texts = spark.createDataFrame(list(enumerate(lines)), "id long, item string")
    members = texts.select(F.lit(7).cast("long").alias("key"), F.col("id").alias("line"))
    groups = texts.where("id < 40").select(F.col("id").alias("line"), F.lit(0).cast("long").alias("component"))
    assert [tuple(r) for r in line_dedup._pairs_apart(members, groups, texts).collect()] == [(5, 60)]


def test_lines_are_cut_where_the_texts_are(spark):
    rows = [(1, "one line\n\nnaïve second\nthird"), (2, "\none line\nown\n third \nthird"), (3, "third\n"), (4, "one line"), (5, None), (6, "\n\nthird"), (7, "one line\nthird\nnaïve second\nß")]
    found = line_dedup.cut_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_cut"]) for r in found.collect()}
    assert got == {1: (rows[0][1], 3, 0), 2: ("\nown\n third ", 4, 2), 3: ("", 1, 1), 4: ("", 1, 1), 5: (None, 0, 0), 6: ("\n", 1, 1), 7: ("ß", 4, 3)}
    # whole texts in batches for Python would take much of a worker's memory
    assert "MapInArrow" not in found._jdf.queryExecution().executedPlan().toString()


def test_one_changed_letter_in_a_line_of_usual_length(spark):
    line = "The museum opens at nine and closes at five on all weekdays"
    rows = [(1, line), (2, line.replace("closes", "cl0ses")), (3, "Bring your own lunch, since the cafe is shut for the winter")]
    got = {r["doc_id"]: r["n_cut"] for r in line_dedup.cut_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 0, 2: 1, 3: 0}


def test_personal_data_positions(spark, empty):
    text = "\u4f60 mail a.b@ex.org, call +1 (555) 010-0199 or 10.0.0.1, not 10.0.0.999; card 4111 1111 1111 1111"  # made up
    row = pii.list_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).where("doc_id = 1").first()
    spans = [s.split(":") for s in row["base_spans"].split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [("email", "a.b@ex.org"), ("phone", "+1 (555) 010-0199"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111")]
    assert pii.list_personal_data(empty).count() == 0


def test_license_labels(spark, empty):
    rows = [(1, "Licensed under the Apache License, Version 2.0. MIT-License!"), (2, "mit der Lizenz"), (3, None), (4, "Licensed under CC BY-NC 4.0")]
    got = {r["doc_id"]: r for r in licenses.label_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["labels"]) == (2, 3, 8, "apache,apache-2.0,mit")
    assert got[2]["labels"] == "" and got[3]["n_words"] == 0 and got[4]["labels"] == "cc-by,cc-by-nc-4.0"
    assert licenses.label_documents(empty).count() == 0


@pytest.mark.parametrize("cases", [
    {"SPDX-License-Identifier: Apache-2.0": "apache-2.0", "// SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: GPL-3.0-only\nint x;": "gpl-3.0"},
    {"It is licensed under MIT.": "mit", "Released under the GPL-2.0": "gpl-2.0", "published under the terms of the BSD-3-Clause": "bsd-3-clause", "published by MIT": ""},
    {"Permission is hereby granted, free of charge, to any person": "mit", "Redistribution and use in source and binary forms, with or without": "bsd", "with permission": ""},
    {"GPLv3": "gpl-3.0", "under GPLv2 or later": "gpl-2.0", "Apache-2.0 license": "apache-2.0", "It is MIT licensed.": "mit", "LGPLv3 licence": "lgpl-3.0", "a GPL license": "gpl", "gfdl licensed": "gfdl", "a license for apache pilots": ""},
], ids=["identifiers", "short names", "sentences", "names before the word license"])
def test_license_rule_families(spark, cases):
    rows = licenses.label_documents(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).collect()
    assert {list(cases)[r["doc_id"]]: r["labels"] for r in rows} == cases


def test_quality_counts(docs, empty):
    got = {r["doc_id"]: r for r in fertility.judge(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert (got[i]["n_words"], got[i]["word_chars"]) == (len(words), sum(map(len, words)))
    assert got[9]["n_dup_lines"] == 2 and got[9]["n_repeat_words"] == 9 and got[10]["base_failed"] and got[0]["kept"]
    assert fertility.judge(empty).count() == 0


def test_short_texts_and_rare_lengths_are_judged_by_their_tokens(spark):
    # made-up prose, and made-up encoding damage: one short text and one longer than all others
    words = "the old house by river was sold last year to a young family who want garden and more light in every room of it".split()
    prose = [" ".join(words[(i * k + k * k) % len(words)] for k in range(1, 41)) for i in range(1, 60)]
    damage = [" ".join(chr(0x2500 + (i * 37 + k) % 120) * 2 + chr(0xA1 + k % 90) for k in range(i)) for i in (12, 900)]
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + damage)], "doc_id long, text string, lang string")
    odd = {r["doc_id"] for r in fertility.judge(rows).collect() if r["odd_tokens"]}
    assert {59, 60} <= odd and len(odd) <= 4


def test_toxicity_learns_word_starts(spark, empty):
    # invented labels: toxic texts hold words with an invented stem
    rows = [(i, " ".join(WORDS[(i * 7 + k) % 400] for k in range(30)) + (f" zorgel{i} zorgat you" if i % 4 == 0 else "")) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = toxicity.score_texts(texts, labels, F.lit(True)).where("doc_id >= 300").collect()
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in scores) >= 98
    assert toxicity.score_texts(texts, labels.where("doc_id < 0"), F.lit(True)).where("score > 0").count() == 0


def test_shards_are_even_and_stable(docs):
    names = [f"s{i}" for i in range(10)]
    before, after = placement.lookup_table(names, 1009), placement.lookup_table(names[:-1], 1009)
    assert {before.count(i) for i in range(10)} <= {100, 101}
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 250
    placed = placement.place_rows(docs, names)
    assert placed.count() == len(TEXTS) and placed.columns == ["doc_id", "text", "lang", "slot", "shard"]


def test_shards_hold_whole_documents(spark, docs, scratch_dir):
    docs.drop("shard").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = queries.document_shards(spark, scratch_dir)
    assert {r["doc_id"]: r["text"] for r in rows.collect()} == dict(enumerate(TEXTS))
    assert all(f"/shard={r['shard']}/" in r["file"] for r in rows.select("shard", F.input_file_name().alias("file")).collect())


def test_shards_of_an_empty_table(spark, empty, scratch_dir):
    empty.drop("shard").write.parquet(f"{scratch_dir}/documents.parquet")
    assert queries.document_shards(spark, scratch_dir).count() == 0


def test_repeated_passages_go_once(spark, empty):
    passage = " ".join(WORDS[:40])
    rows = [(1, "start " + passage), (2, passage + " end"), (3, None), (4, "short"), (5, "x" * 150)]
    got = {r["doc_id"]: r for r in repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), keep_text=True).collect()}
    assert [bytes(got[i]["kept"]) for i in (1, 2, 3, 4)] == [b"start " + passage.encode(), b" end", b"", b"short"]
    assert (got[5]["n_removed"], got[5]["n_spans"]) == (149, 1)
    assert repeated_text.remove_repeats(empty).count() == 0
