"""Reposts traced back to their originals, against a search through all posts."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from podium.plans.reposts import _heads, repost_cascades
from podium.sources.tables import read_table

from conftest import assert_same_rows, data_dir


def _expected(rows):
    posts = {r[0]: r for r in rows}
    ordered = sorted(posts.values(), key=lambda p: (p[2], p[0]))
    parent = {}
    for post_id, _, at, repost, text in posts.values():
        copy = re.match(r"RT @[^:]+: (.+)\Z", text, re.S) if repost else None
        first = next((p for p in ordered if p[4].startswith(copy[1])), None) if copy else None
        if first and first[2] < at:
            parent[post_id] = first[0]
    found: dict[str, list] = {}
    for post_id in parent:
        root, steps = parent[post_id], 1
        while root in parent:
            root, steps = parent[root], steps + 1
        found.setdefault(root, []).append((steps, posts[post_id][1], posts[post_id][2]))
    return [(root, sum(s == 1 for s, *_ in r), len(r), max(s for s, *_ in r), len({a for _, a, _ in r}), max(t for *_, t in r)) for root, r in found.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reposts_of_stored_posts(spark, folder):
    posts = read_table(spark, data_dir(folder), "posts").select("post_id", "author_id", "created_at", "is_retweet", "text")
    assert_same_rows(repost_cascades(posts).collect(), _expected([tuple(r) for r in posts.collect()]))


def test_chains_ties_and_cut_copies(spark):
    # made-up posts
    texts = ["Gold for Avaloria! 🥇\nWhat a day", "RT @ann: Gold for Avaloria! 🥇\nWhat", "RT @bo: RT @ann: Gold for", "RT @cy: RT @bo: RT @ann: Gold",
             "RT @dee: RT @cy: RT @bo: RT", "RT @eve: G", "RT @fay: ", "RT @gil:Gold", "RT @a:b: Gold", "RT @hal: gold for", "Gold for Avaloria! 🥇\nWhat a day", "", "RT @ida: Nothing said this"]
    rows = [(f"{i:02}", f"author{i % 3}", dt.datetime(2021, 7, 5, 10, i), text.startswith("RT"), text) for i, text in enumerate(texts)]
    rows += [rows[1], ("99", "author1", rows[0][2], True, "RT @jo: Gold for"), ("98", "author1", dt.datetime(2021, 7, 6), False, "RT @jo: Gold for")]
    posts = spark.createDataFrame(rows, "post_id string, author_id string, created_at timestamp, is_retweet boolean, text string")
    got = repost_cascades(posts).collect()
    assert_same_rows(got, _expected(rows))
    assert max(r["depth"] for r in got) == 4
    assert repost_cascades(posts.limit(0)).collect() == []


def test_beginnings_leave_texts_behind(spark):
    # made-up posts: texts of 9, 8, 1 and no characters
    heads = _heads(spark.createDataFrame([("a", "Gold now!"), ("b", "Gold now"), ("c", "G"), ("d", "")], "post_id string, text string"))
    assert dict(heads.dtypes) == {"post_id": "string", "head": "bigint"}
    found = {}
    for r in heads.collect():
        found.setdefault(r["post_id"], set()).add(r["head"])
    assert len(found["a"]) == 4 and found["a"] == found["b"] > found["c"] and "d" not in found
