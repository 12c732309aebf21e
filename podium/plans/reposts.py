"""How posts spread: each repost is traced back through the texts it copies.

A repost reads ``RT @name: copy`` and was made from the earliest post whose text starts with the copy. Copies may be
cut short anywhere, so texts and copies are not compared pair by pair. Each distinct copy is first filed under its
longest beginning of 1, 2, 4, 8, ... characters; a text then meets the lengths of copies that share such a beginning
with it, and only its beginnings of those lengths are looked up. The rows this takes grow with the lengths of the
texts, not with the square of their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.lookup import broadcast_if_small, materialize, materialize_last
from podium.operators.sentiment import text_key

_REPOST = r"(?s)^RT @[^:]+: (.+)$"


def _beginning(text: str, length: str) -> Column:
    return text_key(F.substring(F.col(text), F.lit(1), F.col(length)))


def _head(text: str, step: Column) -> Column:
    """Short key of the first ``step`` characters. Two beginnings with one key only add lengths to look up."""
    return F.xxhash64(step, F.substring(F.col(text), F.lit(1), step))


def _heads(posts: DataFrame) -> DataFrame:
    """``post_id, head`` for the first 1, 2, 4, 8, ... characters of each text; the texts would be repeated for each."""
    steps = F.sequence(F.lit(0), F.floor(F.log2(F.length("text")) + 1e-9).cast("int"))
    heads = F.transform(steps, lambda k: _head("text", F.pow(F.lit(2), k).cast("int")))
    return posts.where("text <> ''").select("post_id", F.explode(heads).alias("head"))


def repost_parents(posts: DataFrame) -> DataFrame:
    """``post_id, author_id, created_at, parent_id``: every repost whose original is among ``posts``.

    The parent is the earliest post, then the first by id, whose text starts with the copy, and is older than the
    repost. ``posts`` holds each post once.
    """
    reposts = posts.where("is_retweet").withColumn("copy", F.regexp_extract("text", _REPOST, 1)).where("copy <> ''")
    reposts = materialize(reposts.select("post_id", "author_id", "created_at", text_key("copy").alias("copy_id"), "copy"), "reposts")
    copies = reposts.groupBy("copy_id").agg(F.any_value("copy").alias("copy")).withColumn("n", F.length("copy"))
    copies = copies.withColumn("step", F.pow(F.lit(2), F.floor(F.log2("n") + 1e-9)).cast("int"))
    # a beginning of ``step`` characters is shared by copies of at most ``step`` different lengths
    lengths, _ = broadcast_if_small(copies.groupBy(_head("copy", F.col("step")).alias("head")).agg(F.collect_set("n").alias("lengths")))

    met = _heads(posts).join(lengths, "head").groupBy("post_id").agg(F.array_distinct(F.flatten(F.collect_list("lengths"))).alias("lengths"))
    starts = posts.join(met, "post_id").withColumn("n", F.explode("lengths")).where(F.col("n") <= F.length("text"))
    originals = starts.groupBy(_beginning("text", "n").alias("copy_id")).agg(F.min(F.struct("created_at", "post_id")).alias("first"))
    found = reposts.join(originals, "copy_id").where(F.col("first.created_at") < F.col("created_at"))
    return found.select("post_id", "author_id", "created_at", F.col("first.post_id").alias("parent_id"))


def _roots(parents: DataFrame) -> DataFrame:
    """``parents`` with ``root``, the post without a parent that each leads back to, and the ``steps`` to it.

    Every round doubles the steps that a post looks back, so rounds are logarithmic in the longest chain.
    """
    state = materialize(parents.select("post_id", "author_id", "created_at", F.col("parent_id").alias("root"), F.lit(1).alias("steps")), "repost-roots")
    while True:
        above = state.select(F.col("post_id").alias("root"), F.col("root").alias("next"), F.col("steps").alias("more"))
        # most posts have reached their root; only the others' ancestors are worth a place in the join
        above, _ = broadcast_if_small(above.join(state.select("root").distinct(), "root", "left_semi"))
        if above.isEmpty():
            return state
        state = materialize(state.join(above, "root", "left").select(
            "post_id", "author_id", "created_at", F.coalesce("next", "root").alias("root"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")), "repost-roots")


def repost_cascades(posts: DataFrame) -> DataFrame:
    """``post_id, direct, reposts, depth, authors, last_at`` of every original post with a repost.

    ``direct`` counts reposts of the post itself, ``reposts`` also those of its reposts; ``depth`` is the longest chain.
    """
    def build() -> DataFrame:
        once = posts.groupBy("post_id").agg(*[F.any_value(c).alias(c) for c in ("author_id", "created_at", "is_retweet", "text")])
        # an author who reposts very often is one row per original before authors are counted
        by_author = _roots(repost_parents(materialize(once, "posts"))).groupBy("root", "author_id").agg(
            F.count_if(F.col("steps") == 1).alias("direct"), F.count(F.lit(1)).alias("reposts"), F.max("steps").alias("depth"), F.max("created_at").alias("last_at"))
        return by_author.groupBy(F.col("root").alias("post_id")).agg(
            F.sum("direct").alias("direct"), F.sum("reposts").alias("reposts"), F.max("depth").alias("depth"), F.count("author_id").alias("authors"), F.max("last_at").alias("last_at"))

    return materialize_last(posts.sparkSession, build, "repost-cascades")
