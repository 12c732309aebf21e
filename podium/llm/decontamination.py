"""Find benchmark passages in documents with a prefix-filtered set join, in built-in functions only.

An item is looked for in windows of :data:`WINDOW` words; a shorter item is one window. A window is a set of
short shingles, and a document that holds the window holds all of them, so the window's rarest shingle is
the only one that has to be joined. The join gives the alignments of item and document that are possible;
positions and lengths rule some out, and comparing the words themselves decides the rest.

A null or empty text has no words, an item without words has no windows, and rows that repeat a doc_id count
as one document. Words keep their first order whatever their length; no part of a text is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.lookup import broadcast_if_small, materialize

#: Words in a window, and in the shingles that windows are found by.
WINDOW = 13
SHINGLE = 4

#: Words are runs of ASCII letters, digits and everything beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Joined by every document, so that the table of hits also lists documents without any.
_MARK = 0


def words(text: Column) -> Column:
    """The words of a text in order, as written; none for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def folded_words(text: Column) -> Column:
    """The words of a text with A-Z as a-z and all other letters as they are."""
    return words(F.translate(text, _UPPER, _UPPER.lower()))


def _loose_words(text: Column) -> Column:
    """Words in lower case throughout: far faster to make, and equal wherever :func:`folded_words` are."""
    return words(F.replace(F.lower(text), F.lit("ς"), F.lit("σ")))


def _shingles(found: Column, size: int) -> Column:
    """Hash of the ``size`` words at each position."""
    hashed = F.transform(F.sequence(F.lit(1), F.size(found) - size + 1), lambda i: F.xxhash64(F.slice(found, i, size)))
    return F.when(F.size(found) >= size, hashed).otherwise(F.array().cast("array<bigint>"))


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """Benchmark items in each document: doc_id, n_words, n_hit (words inside a found window) and item_ids.

    ``docs`` has doc_id and text, ``items`` item_id and text.
    """
    known = items.select("item_id", folded_words(F.col("text")).alias("words"), _loose_words(F.col("text")).alias("loose")).where(F.size("words") > 0)
    known = known.groupBy("words").agg(F.first("loose").alias("loose"), F.collect_set("item_id").alias("item_ids"))
    known = known.withColumn("item", F.xxhash64("words")).withColumn("span", F.least(F.size("words"), F.lit(window)))
    known, _ = broadcast_if_small(known)
    sizes = sorted(r[0] for r in known.select(F.least("span", F.lit(shingle))).distinct().collect()) or [shingle]
    places = None
    for size in sizes:
        fits = F.least("span", F.lit(shingle)) == size
        part = known.where(fits).select("item", "span", F.lit(size).alias("size"), F.size("words").alias("length"), F.posexplode(_shingles(F.col("loose"), size)).alias("at", "key"))
        places = part if places is None else places.unionByName(part)
    places = materialize(places, "item-shingles")
    keys = places.select("key").union(docs.sparkSession.range(_MARK, _MARK + 1).select(F.col("id").alias("key"))).distinct()
    keys, _ = broadcast_if_small(keys)

    texts, hits = docs.select("doc_id", _loose_words(F.col("text")).alias("found")), None
    for size in sizes:
        own = _shingles(F.col("found"), size)
        own = F.concat(own, F.array(F.lit(_MARK).cast("long"))) if size == sizes[0] else own
        part = texts.select("doc_id", F.size("found").alias("n_words"), F.posexplode(own).alias("pos", "key")).join(keys, "key")
        hits = part if hits is None else hits.unionByName(part)
    hits = materialize(hits, "shingle-hits")

    # the rarest shingle of each window is its prefix
    rarity = hits.where(F.col("key") != _MARK).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    ranked = places.join(rarity, "key")
    spread = ranked.select("item", "span", "length", "at", "key", "n", F.explode(F.sequence(
        F.greatest(F.lit(0), F.col("at") + F.col("size") - F.col("span")), F.least(F.col("at"), F.col("length") - F.col("span")))).alias("start"), "size")
    prefixes = spread.groupBy("item", "length", "span", "start", "size").agg(F.count(F.lit(1)).alias("present"), F.min(F.struct("n", "key", "at")).alias("rarest"))
    # a window with a shingle that no document has can't occur
    prefixes = prefixes.where(F.col("present") == F.col("span") - F.col("size") + 1).select("item", "length", "span", "start", "rarest.key", "rarest.at")
    prefixes, _ = broadcast_if_small(prefixes)
    begin = F.col("pos") - F.col("at") + F.col("start")
    aligned = hits.join(prefixes, "key").where((begin >= 0) & (begin + F.col("span") <= F.col("n_words")))
    aligned = aligned.groupBy("doc_id", "item", (F.col("pos") - F.col("at")).alias("shift")).agg(F.first("length").alias("length"))
    wanted = materialize(aligned.groupBy("doc_id").agg(F.collect_list(F.struct("item", "shift", "length")).alias("places")), "alignments")

    # compare the words of each alignment; the part of the document beside the item is enough
    beside = docs.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", folded_words(F.col("text")).alias("found"), "places")
    beside = beside.select("doc_id", "found", F.explode("places").alias("p")).select(
        "doc_id", F.col("p.item").alias("item"), F.greatest(F.col("p.shift"), F.lit(0)).alias("from"), F.greatest(-F.col("p.shift"), F.lit(0)).alias("skip"),
        F.expr("slice(found, greatest(p.shift, 0) + 1, p.length + least(p.shift, 0))").alias("part"))
    pairs = beside.join(known, "item").withColumn("rest", F.expr("slice(words, skip + 1, size(part))"))
    same = F.expr("filter(sequence(0, size(part) - span), i -> slice(part, i + 1, span) = slice(rest, i + 1, span))")
    pairs = pairs.where("size(part) >= span").withColumn("starts", same).where("size(starts) > 0")
    hit = F.expr("array_distinct(flatten(transform(starts, i -> sequence(from + i, from + i + span - 1))))")
    per_doc = pairs.select("doc_id", "item_ids", hit.alias("hit")).groupBy("doc_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))
    every = hits.where(F.col("key") == _MARK).groupBy("doc_id").agg(F.max("n_words").cast("long").alias("n_words"))
    return every.join(per_doc, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("item_ids", F.array().cast(per_doc.schema["item_ids"].dataType)).alias("item_ids"))


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether a twentieth of a document's words lies in benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, with all their columns, that are not contaminated."""
    found = find_items(docs, items).where(contaminated(F.col("n_hit"), F.col("n_words")))
    return docs.join(materialize(found.select("doc_id"), "contaminated"), "doc_id", "left_anti").select(*docs.columns)
