"""Periodic runs of made-up words against a search of all periods."""

from __future__ import annotations

import random

import numpy as np

from podium.llm import periodic_runs


def _search(words: list[int]) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(24, 3 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((a, b, q) for (a, b), q in found.items())


def test_transform_is_exact():
    numbers = np.random.default_rng(1).integers(0, periodic_runs.PRIME, (3, 64))
    assert (periodic_runs.transform_back(periodic_runs.transform(numbers)) == numbers).all()


def test_all_runs_of_many_texts():
    draw = random.Random(5)
    texts = []
    for _ in range(800):
        words = []
        while len(words) < draw.randint(0, 400):
            part = [draw.randint(0, draw.choice([1, 3, 50])) for _ in range(draw.randint(1, 40))]
            times = draw.choice([1, 1, 3, 4, 7])
            words += (part * times)[: len(part) * times - draw.randint(0, len(part) - 1)]
        texts.append(words)
    limits = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    got = periodic_runs.find_runs(np.array([w for t in texts for w in t]), limits)
    for i, words in enumerate(texts):
        mine = got[(got[:, 0] >= limits[i]) & (got[:, 0] < limits[i + 1])] - [limits[i], limits[i], 0]
        assert sorted(map(tuple, mine.tolist())) == _search(words)


def test_collapsed_texts(spark):
    loop = "all work and no play "
    texts = ["once upon " + loop * 9 + "all the end", None, "", " \n ", "a  b\nc", "x " * 5000, loop * 2]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert [got[i]["collapsed"] for i in range(7)] == ["once upon all work and no play the end", "", "", "", "a b c", "x", (loop * 2).strip()]
    assert [tuple(r) for r in got[0]["runs"]] == [(2, 46, 5)] and got[6]["runs"] == []
    best = {r["doc_id"]: r for r in periodic_runs.run_digests(docs).collect()}
    assert (best[5]["n_runs"], best[5]["exponent_milli"], best[1]["start"]) == (1, 5_000_000, None)
    assert periodic_runs.run_digests(docs.where("doc_id < 0")).count() == 0
