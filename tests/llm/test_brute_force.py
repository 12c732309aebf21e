"""Corpus operators on random small tables, made up here, against restatements that compare everything with everything."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from podium.llm import decontamination, licenses, ngram_join, repeated_text

LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def _lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(11)
    words = ["the", "Old", "house", "by", "river", "é", "was", "sold,", "x1y", "again", "MIT", "license", "cc", "by", "你好"]
    pool = [" ".join(draw.choices(words, k=draw.randint(15, 60))) for _ in range(12)]
    made: list[str | None] = [None, "", " \n", "one two", "one two"]
    for _ in range(90):
        parts = [draw.choice(pool) if draw.random() < 0.5 else " ".join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(draw.randint(1, 3))]
        text = draw.choice([" ", "\n"]).join(parts)
        if draw.random() < 0.4:
            at = draw.randrange(len(text))
            text = text[:at] + draw.choice(["", "zz", " new "]) + text[at + 1 :]
        made += [text] * draw.choice([1, 1, 2])
    made += ["a" * 230, "ab " * 90, "ba " * 90]
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_benchmark_windows(spark, docs, texts):
    draw = random.Random(4)
    items = [None, "", "the old", *(" ".join(LETTERS.findall(draw.choice(texts) or "")[:40]) for _ in range(15))]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.find_items(docs, table).collect()}
    for i, text in enumerate(texts):
        words, hit, found = LETTERS.findall(_lower(text)), set(), set()
        for item, content in enumerate(items):
            item_words = LETTERS.findall(_lower(content))
            size = min(13, len(item_words))
            windows = {tuple(item_words[k : k + size]) for k in range(len(item_words) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(item)
        assert (got[i]["n_words"], got[i]["n_hit"], set(got[i]["item_ids"] or [])) == (len(words), len(hit), found)


def test_linked_documents(docs, texts):
    sets = []
    for text in texts:
        words = SPACED.findall(_lower(text))
        sets.append({tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


@pytest.mark.parametrize("max_bucket", [10_000, 2], ids=["sorted", "large buckets counted"])
def test_repeated_passages(docs, texts, max_bucket):
    seen, kept = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        kept.append(bytes(b for k, b in enumerate(data) if k not in gone))
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeated_text.remove_repeats(docs, keep_text=True, max_bucket=max_bucket).collect()}
    assert got == dict(enumerate(kept))


def test_plain_license_phrases(docs, texts):
    phrases = {("gnu", "general", "public", "license"): "gpl", ("apache", "license"): "apache", ("cc", "by"): "cc-by", ("mit", "license"): "mit"}
    for row in licenses.label_documents(docs).collect():
        words = LETTERS.findall(_lower(texts[row["doc_id"]]))
        places = sorted((k, label) for k in range(len(words)) for phrase, label in phrases.items() if tuple(words[k : k + len(phrase)]) == phrase)
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (len(words), len(places), ",".join(sorted({p[1] for p in places})))
        assert (row["first_word"], row["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
