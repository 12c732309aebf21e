"""Sentiment over all posts against restatements that go through every post of every window."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from podium import jobs
from podium.plans import yearly_profile
from podium.sources.tables import entries, read_table

from conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scored(spark, request):
    """The folder, the score of each text, each topic's posts, and each post's date and text."""
    folder = data_dir(request.param)
    posts = {r["post_id"]: (r["created_at"].date(), r["text"]) for r in read_table(spark, folder, "posts").selectExpr("post_id", "created_at", "text").collect()}
    score = {r["text"]: r["compound"] for r in jobs.score_sentiment(spark, folder).collect()}
    matched: dict[str, set[str]] = {r["topic"]: set() for r in read_table(spark, folder, "topic_rules").collect()}
    for r in jobs.match_topics(spark, folder).collect():
        matched[r["topic"]].add(r["post_id"])
    return folder, score, matched, posts


def _mean(values):
    return sum(values) / len(values) if values else None


def test_saved_hits_against_all_posts(spark, scored):
    folder, score, matched, posts = scored
    window = {r["topic"]: r["window_days"] for r in read_table(spark, folder, "topic_rules").collect()}
    fetched: dict[tuple, dict[str, list[str]]] = {}
    for page in read_table(spark, folder, "post_pages").collect():
        for hit in page["data"] or []:
            if hit and hit["id"] is not None:
                fetched.setdefault((page["topic"], page["run_ts"].date()), {}).setdefault(hit["id"], []).append(hit["text"])
    expected = []
    for topic, days in window.items():
        for k in range(184):
            day = dt.date(2021, 7, 2) + dt.timedelta(k)
            archive = {p for p in matched[topic] if day - dt.timedelta(days) <= posts[p][0] < day}
            hits = fetched.get((topic, day), {})
            texts = [min((t for t in found if t is not None), default=None) for found in hits.values()]
            expected.append((topic, day, len(archive), _mean([score[posts[p][1]] for p in archive]), len(hits),
                             _mean([score.get(t, 0.0) if t else 0.0 for t in texts]), len(set(hits) - archive)))
    got = jobs.search_sample_check(spark, folder)
    assert got.columns == ["topic", "run_date", "archive_posts", "archive_score", "fetched_posts", "fetched_score", "unmatched"]
    rounded = lambda rows: [tuple(round(v, 9) + 0.0 if isinstance(v, float) else v for v in r) for r in rows]
    assert_same_rows(rounded(got.collect()), rounded(expected))


def test_topics_beside_their_teams(spark, scored):
    folder, score, matched, posts = scored
    teams = sorted(read_table(spark, folder, "medal_standings").collect(), key=lambda r: (-r["total"], r["team"]))
    got = {r["topic"]: r for r in jobs.sentiment_vs_medals(spark, folder).collect()}
    assert set(got) == set(matched)
    for topic, ids in matched.items():
        team = next((t for t in teams if topic in re.findall(r"[^\W_]+", t["team"].lower())), None)
        mean = _mean([score[posts[p][1]] for p in ids])
        assert (got[topic]["posts"], got[topic]["team"], got[topic]["gold"]) == (len(ids), team and team["team"], team and team["gold"])
        assert got[topic]["score"] == (mean if mean is None else pytest.approx(mean, abs=1e-9))


def test_a_new_year_reads_no_older_entries(spark, scratch_dir):
    every = entries(spark, data_dir())
    last = every.selectExpr("max(year)").first()[0]
    path = f"{scratch_dir}/value-counts"
    yearly_profile.store_value_counts(every.where(f"year < {last}"), path)
    before = yearly_profile.profile_by_year(spark, path).collect()
    for _ in range(2):  # a rerun replaces the year
        yearly_profile.store_value_counts(every.where(f"year = {last}"), path)
    after = yearly_profile.profile_by_year(spark, path).collect()
    assert_same_rows([r for r in after if r["year"] < last], before)
    newest = {r["column_name"]: r[3:] for r in after if r["year"] == last}
    whole = {r["column_name"]: r[1:] for r in jobs.describe_numeric(spark, data_dir()).collect()}
    assert_same_rows(newest.values(), [whole[c] for c in newest])


def test_words_behind_a_mood(spark, scored):
    folder, score, matched, posts = scored
    words = {r["token"] for r in read_table(spark, folder, "sentiment_lexicon").where("kind = 'word'").collect()}
    texts = {t: {re.sub(r"^[\W_]+|[\W_]+$", "", p).lower() for p in t.split()} for _, t in posts.values()}
    expected = []
    for topic, ids in matched.items():
        for word in words:
            used = [posts[p][1] for p in ids if len(word) > 1 and word in texts[posts[p][1]]]
            others = [posts[p][1] for p in ids if not (len(word) > 1 and word in texts[posts[p][1]])]
            if used:
                expected.append((topic, word, len(used), _mean([score[t] for t in used]), len(others), _mean([score[t] for t in others])))
    rounded = lambda rows: [tuple(round(v, 9) + 0.0 if isinstance(v, float) else v for v in r) for r in rows]
    assert_same_rows(rounded(jobs.sentiment_drivers(spark, folder).collect()), rounded(expected))


def test_first_and_later_records(spark, scored):
    folder, score, matched, _ = scored
    hits = [(p["topic"], p["run_ts"].date(), p["fetched_at"], score.get(h["text"], 0.0) if h and h["text"] else 0.0)
            for p in read_table(spark, folder, "post_pages").collect() for h in p["data"] or []]
    expected = []
    for topic in matched:
        own = [h[1:] for h in hits if h[0] == topic]
        for k in range(184):
            day = dt.date(2021, 7, 2) + dt.timedelta(k)
            final = [h for h in own if h[0] <= day]
            first = [s for _, at, s in final if at.date() <= day]
            late = max((at for _, at, _ in final if at.date() > day), default=None)
            expected.append((topic, day, len(first), _mean(first), len(final), _mean([s for *_, s in final]), late))
    rounded = lambda rows: [tuple(round(v, 9) + 0.0 if isinstance(v, float) else v for v in r) for r in rows]
    assert_same_rows(rounded(jobs.score_revisions(spark, folder).collect()), rounded(expected))
