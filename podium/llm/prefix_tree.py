"""The tree of common beginnings of conversations, with totals for every subtree.

A node is a distinct sequence of first turns; conversations that begin with it are its members. Shared beginnings
need to be tokenised, or run through a model, only once: the tree says where they are and how much that saves.

Depths are cut into bands of :data:`HEIGHT`. To sum a value over subtrees, a node adds its own only to itself and to
the nodes above it in its band. The node at the end of the band above is the band's root. The roots form a tree
of their own, :data:`HEIGHT` times less deep, whose sums come from the same steps; each root then brings its
finished total into its own band. So a node is written at most :data:`HEIGHT` times, and the rounds grow with the
logarithm of the longest conversation. The ids of the nodes are hashed in the same bands, so no conversation is
gathered whole, however long it is.

Turns are ordered by number (null first), role and text; a null role or text counts as empty. Turns of a null
conversation are left out. Repeated rows are repeated turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.lookup import materialize, materialize_last
from podium.operators.relational import number_rows

#: Depths in a band.
HEIGHT = 16


def _nothing() -> Column:
    """The id of the node without turns."""
    return F.lit(b"")


def _hash(content: Column) -> Column:
    return F.unhex(F.md5(content))


def order_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its position in its conversation, from 1, and the number of turns there: conv_id, position, n_turns, role, text."""
    turns = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    placed = number_rows(turns, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")])
    firsts = placed.groupBy("conv_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n_turns"))
    return placed.join(firsts, "conv_id").select("conv_id", (F.col("place") - F.col("first") + 1).alias("position"), "n_turns", "role", "text")


def _levels(rows: DataFrame, height: int) -> list[DataFrame]:
    """Ids of the beginnings that end with each of the ``rows`` (conv_id, depth, key, n_bytes), and of the trees of band roots above.

    Each level has conv_id, depth, n_bytes, id, above (ids before it in its band) and root (id of its band's root,
    null in the first band). The ids of one level's roots are ids of the next level.
    """
    banded = rows.groupBy("conv_id", F.floor((F.col("depth") - 1) / height).alias("band")).agg(F.sort_array(F.collect_list(F.struct("depth", "key", "n_bytes"))).alias("items"))
    # what each beginning holds of its band
    parts = F.transform("items", lambda _, i: _hash(F.aggregate(F.slice("items", F.lit(1), i + 1), _nothing(), lambda a, x: F.concat(a, x["key"]))))
    banded = materialize(banded.withColumn("parts", parts), "bands")
    upper: list[DataFrame] = []
    root, end = F.lit(None).cast("binary"), F.lit(None).cast("binary")
    if banded.where("band > 0").isEmpty():
        banded = banded.withColumns({"root": root, "end": end})
    else:
        upper = _levels(banded.select("conv_id", (F.col("band") + 1).alias("depth"), F.element_at("parts", -1).alias("key"), F.lit(0).alias("n_bytes")), height)
        roots = upper[0].select("conv_id", (F.col("depth") - 1).alias("band"), parent(F.col("above"), F.col("root")).alias("root"), F.col("id").alias("end"))
        banded = banded.join(roots, ["conv_id", "band"])
    ids = F.transform("parts", lambda part, i: F.when((i == height - 1) & F.col("end").isNotNull(), F.col("end")).otherwise(_hash(F.concat(F.coalesce("root", _nothing()), part))))
    single = banded.withColumn("ids", ids).select("conv_id", "root", "ids", F.posexplode("items").alias("at", "item"))
    level = single.select("conv_id", "item.depth", "item.n_bytes", F.col("ids")[F.col("at")].alias("id"), F.slice("ids", F.lit(1), F.col("at")).alias("above"), "root")
    return [materialize(level, "beginnings"), *upper]


def parent(above: Column, root: Column) -> Column:
    """Id of the node above."""
    return F.when(F.size(above) > 0, F.element_at(above, -1)).otherwise(root)


def _subtree_sums(nodes: DataFrame, roots: list[DataFrame], values: list[str]) -> DataFrame:
    """``values`` of ``nodes`` (id, above, root) summed over each subtree, its top included; ``roots`` are the levels above."""
    if roots:
        bands = nodes.where("root is not null").groupBy(F.col("root").alias("id")).agg(*(F.sum(v).alias(v) for v in values))
        places = roots[0].groupBy("id").agg(F.first("above").alias("above"), F.first("root").alias("root"))
        below = _subtree_sums(materialize(bands.join(places, "id"), "bands"), roots[1:], values)
        below = below.withColumnsRenamed({v: f"below_{v}" for v in values})
        nodes = nodes.join(below, "id", "left").select("id", "above", *((F.col(v) + F.coalesce(f"below_{v}", F.lit(0))).alias(v) for v in values))
    spread = nodes.select(F.explode(F.concat("above", F.array("id"))).alias("id"), *values)
    return materialize(spread.groupBy("id").agg(*(F.sum(v).alias(v) for v in values)), "subtree-sums")


def _hash_members(ends: DataFrame) -> DataFrame:
    """For each id the SHA-256 of its conv_ids, ascending and joined by commas.

    Such a hash has to see them in order, so one task reads those of one node as a stream; it holds none of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for node, conv in zip(batch.column("id").to_pylist(), batch.column("conv_id").to_pylist()):
                if node == now:
                    digest.update(b",%d" % conv)
                    continue
                if digest:
                    done.append((now, digest.hexdigest()))
                now, digest = node, hashlib.sha256(b"%d" % conv)
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["id", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([digest.hexdigest()])], ["id", "ends_sha256"])

    return ends.repartition("id").sortWithinPartitions("id", "conv_id").mapInArrow(run, "id binary, ends_sha256 string")


def build_tree(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """All nodes of the tree of ``turns`` (conv_id, turn, role, text), the one without turns included.

    ``conversations`` (conv_id) also lists those without turns. A node has conv_id (its smallest member), depth,
    parent_conv_id (null at the top), n_convs (members), n_children, n_leaves (nodes without children in its subtree),
    saved_tokens (bytes of text that members need not repeat, over its subtree) and ends_sha256 (hash of the
    members that end there). Without conversations there are no nodes.
    """
    return materialize_last(turns.sparkSession, lambda: _build(turns, conversations, height), "prefix-tree")


def _build(turns: DataFrame, conversations: DataFrame | None, height: int) -> DataFrame:
    ordered = order_turns(turns)
    keys = _hash(F.concat(F.octet_length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")))
    rows = materialize(ordered.select("conv_id", F.col("position").alias("depth"), "n_turns", keys.alias("key"), F.octet_length("text").alias("n_bytes")), "turns")
    every = rows.select("conv_id").distinct()
    if conversations is not None:
        every = every.union(conversations.where("conv_id is not null").select("conv_id")).distinct()
    every = materialize(every.join(rows.where("depth = n_turns").select("conv_id", "n_turns"), "conv_id", "left"), "conversations")
    level, *roots = _levels(rows, height)

    above = F.when(F.col("root").isNull(), F.concat(F.array(_nothing()), "above")).otherwise(F.col("above"))
    nodes = level.withColumn("above", above).groupBy("id").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_bytes").alias("n_bytes"), F.first("above").alias("above"), F.first("root").alias("root"))
    top = every.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        _nothing().alias("id"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).alias("n_bytes"), F.array().cast("array<binary>").alias("above"), F.lit(None).cast("binary").alias("root"))
    nodes = materialize(nodes.unionByName(top).withColumn("parent", parent(F.col("above"), F.col("root"))), "nodes")

    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, "id", "left").fillna(0, ["n_children"]), "nodes")
    own = nodes.select("id", "above", "root", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"))
    sums = _subtree_sums(own, roots, ["n_leaves", "saved_tokens"])

    last = level.join(every.select("conv_id", F.col("n_turns").alias("depth")), ["conv_id", "depth"]).select("id", "conv_id")
    ends = _hash_members(last.union(every.where("n_turns is null").select(_nothing(), "conv_id")))
    parents = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "id").join(ends, "id", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
