"""Declared schemas of every input and output table.

Inputs are read with these schemas, never inferred, so a change in a source file surfaces as a
read error instead of a silently different type.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENTRY_COLUMNS = [
    "athlete_id", "name", "sex", "age", "height", "weight", "team", "noc", "games",
    "year", "season", "city", "sport", "event", "medal",
]

ATHLETE_EVENTS = T.StructType([
    T.StructField("athlete_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("team", T.StringType()),
    T.StructField("noc", T.StringType()),
    T.StructField("games", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("season", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("sport", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("medal", T.StringType()),
])

NUMERIC_ENTRY_COLUMNS = ["athlete_id", "age", "height", "weight", "year"]
TEXT_ENTRY_COLUMNS = ["name", "sex", "team", "noc", "games", "season", "city", "sport", "event", "medal"]
MEASURE_COLUMNS = ["height", "weight", "age"]

FEATURED = T.StructType(
    ATHLETE_EVENTS.fields
    + [T.StructField("bmi", T.DoubleType()), T.StructField("all_time_total", T.LongType())]
)

NOC_REGIONS = T.StructType([
    T.StructField("noc", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("notes", T.StringType()),
])

MEDAL_STANDINGS = T.StructType([
    T.StructField("rank", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("gold", T.LongType()),
    T.StructField("silver", T.LongType()),
    T.StructField("bronze", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("rank_by_total", T.LongType()),
])

POSTS = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("is_retweet", T.BooleanType()),
    T.StructField("text", T.StringType()),
])

HIT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("text", T.StringType()),
])

POST_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("data", T.ArrayType(HIT)),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("kind", T.StringType()),
])

TOPIC_RULES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("all_of", T.ArrayType(T.StringType())),
    T.StructField("any_of", T.ArrayType(T.StringType())),
    T.StructField("lang", T.StringType()),
    T.StructField("exclude_retweets", T.BooleanType()),
    T.StructField("max_results", T.IntegerType()),
    T.StructField("window_days", T.IntegerType()),
])

#: Table name -> declared schema, for :func:`podium.sources.tables.read_table`.
TABLES = {
    "athlete_events": ATHLETE_EVENTS,
    "noc_regions": NOC_REGIONS,
    "medal_standings": MEDAL_STANDINGS,
    "posts": POSTS,
    "post_pages": POST_PAGES,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "topic_rules": TOPIC_RULES,
}
