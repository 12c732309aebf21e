"""Sentiment scoring, topic matching and the daily series against plain-Python restatements.

The short texts and lexicon in this file are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

import regex
from pyspark.sql import functions as F

from podium import jobs
from podium.sources.tables import read_table

from conftest import data_dir

SPACE = regex.compile(r"[ \t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+")
STRIP = regex.compile(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$")


def brute_compound(text: str, lexicon: dict[str, tuple[float | None, str]]) -> float:
    """The scoring rules, one text at a time."""
    toks = [t for t in (STRIP.sub("", p) for p in SPACE.split(text)) if len(t) >= 2]
    caps = [t == t.upper() and t != t.lower() for t in toks]
    mixed = not all(caps)
    kinds = [lexicon.get(t.lower(), (None, None))[1] for t in toks]
    contrast = [i for i, k in enumerate(kinds) if k == "contrast"]
    first = contrast[0] if contrast else None
    total = 0.0
    for i, t in enumerate(toks):
        valence, kind = lexicon.get(t.lower(), (None, None))
        if kind != "word" or valence is None:
            continue
        v = valence
        sign = -1.0 if v < 0 else 1.0
        if caps[i] and mixed:
            v += sign * 0.733
        for d, w in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - d >= 0 and kinds[i - d] == "booster":
                v += sign * 0.293 * w
            elif i - d >= 0 and kinds[i - d] == "dampener":
                v -= sign * 0.293 * w
        if any(i - d >= 0 and kinds[i - d] == "negator" for d in (1, 2, 3)):
            v *= -0.74
        if first is not None:
            v = v * 0.5 if i < first else v * 1.5 if i > first else v
        total += v
    if total != 0:
        bangs, marks = min(text.count("!"), 4), text.count("?")
        amp = bangs * 0.292 + (0.96 if marks > 3 else marks * 0.18 if marks > 1 else 0.0)
        total += amp if total > 0 else -amp
    c = total / math.sqrt(total * total + 15)
    return float(Decimal(repr(c)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def small_lexicon(spark):
    rows = [("good", 2.0, "word"), ("great", 3.0, "word"), ("bad", -2.0, "word"),
            ("very", None, "booster"), ("not", None, "negator"), ("but", None, "contrast"),
            ("barely", None, "dampener")]
    return spark.createDataFrame(rows, "token string, valence double, kind string")


def test_whole_post_tables_match_brute_force(spark):
    for scale in ("sf0.001", "odd"):
        folder = data_dir(scale)
        lexicon = read_table(spark, folder, "sentiment_lexicon")
        lexmap = {r["token"]: (r["valence"], r["kind"]) for r in lexicon.collect()}
        scored = jobs.score_sentiment(spark, folder).collect()
        texts = {r["text"] for r in read_table(spark, folder, "posts").select("text").collect()}
        assert len(scored) == len(texts)
        off = [r["text"] for r in scored if abs(r["compound"] - brute_compound(r["text"], lexmap)) > 1.01e-4]
        assert not off, off[:3]


def test_daily_sentiment_against_its_parts(spark, scratch_dir):
    folder = data_dir("sf0.001")
    latest = jobs.latest_per_run(spark, folder)
    posts = read_table(spark, folder, "posts").dropDuplicates(["post_id"]).select("post_id", "text")
    scores = jobs.score_sentiment(spark, folder)
    log = latest.join(posts, "post_id").join(scores, "text").select("topic", "run_date", "post_id", "compound")
    rows = log.collect()
    for dedupe in (False, True):
        got = {(r["topic"], r["run_date"]): (r["records"], r["score"]) for r in
               (jobs.daily_sentiment_dedup if dedupe else jobs.daily_sentiment)(spark, folder, f"{scratch_dir}/{dedupe}").collect()}
        first = {}
        for r in rows:
            key = (r["topic"], r["post_id"])
            first[key] = min(first.get(key, r["run_date"]), r["run_date"])
        for (topic, d), (records, score) in got.items():
            mine = [r["compound"] for r in rows if r["topic"] == topic and r["run_date"] <= d
                    and (not dedupe or first[(topic, r["post_id"])] == r["run_date"])]
            assert records == len(mine)
            if mine:
                assert abs(score - sum(mine) / len(mine)) < 1e-6
            else:
                assert score is None
        assert len(got) == 10 * ((dt.date(2022, 1, 1) - dt.date(2021, 7, 2)).days + 1)


def test_daily_rerun_replaces_instead_of_appending(spark, scratch_dir):
    folder = data_dir("sf0.001")
    first = jobs.daily_sentiment(spark, folder, scratch_dir).collect()
    log_rows = spark.read.parquet(f"{scratch_dir}/log").count()
    again = jobs.daily_sentiment(spark, folder, scratch_dir).collect()
    assert spark.read.parquet(f"{scratch_dir}/log").count() == log_rows
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert spark.read.parquet(f"{scratch_dir}/scores").count() == len(first)


def test_scores_wide_has_a_column_per_topic(spark, scratch_dir):
    folder = data_dir("sf0.001")
    wide = jobs.scores_wide(spark, folder, scratch_dir)
    topics = sorted(r["topic"] for r in read_table(spark, folder, "topic_rules").collect())
    assert wide.columns == ["run_date", *topics]
    assert wide.count() == (dt.date(2022, 1, 1) - dt.date(2021, 7, 2)).days + 1
    assert wide.select(F.count_distinct("run_date")).first()[0] == wide.count()
    daily = {(r["topic"], r["run_date"]): r["score"] for r in jobs.daily_sentiment(spark, folder, f"{scratch_dir}/d").collect()}
    for row in wide.collect():
        for t in topics:
            assert row[t] == daily[(t, row["run_date"])]


def test_average_sentiment_over_pages(spark):
    folder = data_dir("sf0.001")
    lexicon = read_table(spark, folder, "sentiment_lexicon")
    lexmap = {r["token"]: (r["valence"], r["kind"]) for r in lexicon.collect()}
    hits = jobs.scan_search_pages(spark, folder).collect()
    got = {r["topic"]: (r["records"], r["score"]) for r in jobs.average_sentiment(spark, folder).collect()}
    for topic, (records, score) in got.items():
        mine = [brute_compound(h["text"], lexmap) for h in hits if h["topic"] == topic]
        assert records == len(mine)
        assert abs(score - sum(mine) / len(mine)) < 1e-6


def test_dates_do_not_depend_on_the_session_time_zone(spark):
    folder = data_dir("sf0.001")
    utc = {name: sorted(map(repr, getattr(jobs, name)(spark, folder).collect()))
           for name in ("latest_per_run", "scan_search_pages")}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for name, rows in utc.items():
            # Timestamps print in the session zone; compare dates and instants instead.
            df = getattr(jobs, name)(spark, folder)
            ts = [c for c, t in df.dtypes if t == "timestamp"]
            got = sorted(map(repr, df.select(*[F.unix_micros(c).alias(c) if c in ts else F.col(c) for c in df.columns]).collect()))
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            want = sorted(map(repr, df.select(*[F.unix_micros(c).alias(c) if c in ts else F.col(c) for c in df.columns]).collect()))
            spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
            assert len(rows) == len(got) and got == want, name
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
