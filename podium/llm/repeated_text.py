"""Remove long passages that an earlier document, or an earlier part of the same one, already has.

Repeated strings of :data:`LENGTH` bytes are found by sorting suffixes, but only where a text can hold any. Every
string belongs to the smallest hash of its short substrings, so equal strings belong to equal anchors. Neighbouring
strings with one anchor form a stretch. A stretch that repeats an earlier one whole goes at once. Where different
stretches share an anchor, the bytes of each are shipped once to the anchor's bucket, and the strings that start in
them are sorted there deep-shallow: first by a few leading bytes, then groups that still agree by a blind trie, which
looks only at the places where its strings branch. Strings that end in one leaf are equal byte for byte.

A bucket of more than :data:`MAX_BUCKET` different stretches would be too much for one task. Its strings are counted
one by one instead, by 128-bit hashes, in an aggregate that Spark spreads over all tasks.

A null text counts as empty. Texts shorter than :data:`LENGTH` bytes lose nothing. Rows must not repeat a doc_id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.text import Block, blocks, text_buffers
from podium.operators.lookup import broadcast_if_small, hint_if_small, materialize, materialize_last

#: Bytes of a repeated string, and of the substrings that anchor it.
LENGTH = 100
ANCHOR = 20
#: Leading bytes by which all strings of a bucket are sorted before tries take over.
SHALLOW = 16
#: Different stretches that one task sorts together.
MAX_BUCKET = 10_000


def _stretches(block: Block) -> tuple[np.ndarray, ...]:
    """Row, first and last string start, and anchor hash of each stretch."""
    size = len(block.data)
    if size < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    at = np.arange(size - ANCHOR + 1)
    hashes = block.hashes(at, at + ANCHOR)
    least, reach, goal = hashes, 1, LENGTH - ANCHOR + 1
    while reach < goal:
        step = min(reach, goal - reach)
        least = np.minimum(least[step:], least[:-step])
        reach += step
    # the leftmost anchor stays the same until it changes its hash or falls out of the string
    new = np.ones(len(least), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (hashes[: len(least) - 1] == least[:-1])
    new[block.offsets[block.offsets < len(least)]] = True
    first = np.flatnonzero(new)
    rows = block.row_of(first)
    limit = block.offsets[rows + 1] - LENGTH
    last = np.minimum(np.append(first[1:], len(least)) - 1, limit)
    whole = first <= limit
    return rows[whole], first[whole], last[whole], least[first[whole]]


def _anchored(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block = Block(batch.column("text"))
            rows, first, last, anchors = _stretches(block)
            whole = block.hashes(first, last + LENGTH) if len(first) else anchors
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), pa.array(first - block.offsets[rows]), pa.array((last - first + 1).astype(np.int32)),
                                              pa.array(anchors.view(np.int64)), pa.array(whole.view(np.int64))], ["doc_id", "at", "n", "anchor", "whole"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, at long, n int, anchor long, whole long")


def _starts(block: Block, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.StructArray]:
    """Row, start in the block and number of strings of the stretches that are listed for each text, and the list itself."""
    parts = column.flatten()
    rows = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
    return rows, parts.field("at").to_numpy() + block.offsets[rows], parts.field("n").to_numpy().astype(np.int64), parts


def _ramps(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as many numbers as its size says."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _contents(docs: DataFrame) -> DataFrame:
    """The bytes of each listed stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block = Block(batch.column("text"))
            rows, starts, n, parts = _starts(block, batch.column("parts"))
            data = block.data.tobytes()
            content = [data[a:b] for a, b in zip(starts.tolist(), (starts + n + LENGTH - 1).tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), *(parts.field(c) for c in ("at", "n", "anchor")), pa.array(content, pa.binary())], ["doc_id", "at", "n", "anchor", "content"])

    return docs.select("doc_id", "text", "parts").mapInArrow(run, "doc_id long, at long, n int, anchor long, content binary")


def _strings(docs: DataFrame) -> DataFrame:
    """The hashes of both halves of each string in the listed stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block = Block(batch.column("text"))
            rows, starts, n, _ = _starts(block, batch.column("parts"))
            rows, starts, middle = np.repeat(rows, n), _ramps(starts, n), LENGTH // 2
            halves = (block.hashes(starts, starts + middle), block.hashes(starts + middle, starts + LENGTH))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), pa.array(starts - block.offsets[rows]), *(pa.array(h.view(np.int64)) for h in halves)], ["doc_id", "at", "left", "right"])

    return docs.select("doc_id", "text", "parts").mapInArrow(run, "doc_id long, at long, left long, right long")


def _split(keys: np.ndarray, members: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the members of each group by key and split it where keys differ; members left alone are dropped."""
    order = np.lexsort((keys, groups))
    keys, members, groups = keys[order], members[order], groups[order]
    new = np.ones(len(members) + 1, dtype=bool)
    new[1:-1] = (groups[1:] != groups[:-1]) | (keys[1:] != keys[:-1])
    shared = ~(new[:-1] & new[1:])
    return members[shared], np.cumsum(new[:-1])[shared]


def repeats_in_groups(data: np.ndarray, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Whether each string of :data:`LENGTH` bytes equals one listed before it in its group.

    All groups are sorted at once, eight bytes at a time. Sorting is stable, so the first member of a group of equal
    strings is the one listed first.
    """
    padded = np.append(data, np.zeros(7, np.uint8)).astype(np.uint64)
    for step in (1, 2, 4):  # the eight bytes from each place as one number
        padded = (padded[:-step] << np.uint64(8 * step)) | padded[step:]
    eight, later, members = padded, np.zeros(len(starts), dtype=bool), np.arange(len(starts))
    for depth in range(0, SHALLOW, 8):
        members, groups = _split(eight[starts[members] + depth], members, groups)
    while len(members):
        # each group is a node of a trie: find where its strings first branch, and go on with its branches
        heads = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        sizes = np.diff(np.append(heads, len(members)))
        head = np.repeat(members[heads], sizes)
        branch, same = np.full(len(members), LENGTH), np.arange(len(members))
        for depth in [*range(SHALLOW, LENGTH - 8, 8), LENGTH - 8]:
            equal = eight[starts[members[same]] + depth] == eight[starts[head[same]] + depth]
            branch[same[~equal]] = depth
            same = same[equal]
        branch = np.repeat(np.minimum.reduceat(branch, heads), sizes)
        leaf = branch == LENGTH
        later[members[leaf & (members != head)]] = True
        members, groups, branch = members[~leaf], groups[~leaf], branch[~leaf]
        members, groups = _split(eight[starts[members] + branch], members, groups)
    return later


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows ordered by anchor, in tables that never part the rows of one anchor."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held else table
        anchors = held.column("anchor").to_numpy()
        done = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
        if done:
            yield held.slice(0, done)
            held = held.slice(done)
    if held:
        yield held


def _sorted_repeats(contents: DataFrame) -> DataFrame:
    """Runs of ``n`` strings from ``at`` on that equal earlier ones of their anchor's bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_buckets(batches):
            data, offsets = text_buffers(table.column("content"))
            doc_ids, at, n, anchors = (table.column(c).to_numpy() for c in ("doc_id", "at", "n", "anchor"))
            stretch = np.repeat(np.arange(len(n)), n)
            starts = _ramps(offsets[:-1], n.astype(np.int64))
            later = repeats_in_groups(data, starts, np.cumsum(np.append(0, anchors[1:] != anchors[:-1]))[stretch])
            edge = np.ones(len(stretch) + 1, dtype=bool)
            edge[1:-1] = (stretch[1:] != stretch[:-1]) | (later[1:] != later[:-1])
            edges = np.flatnonzero(edge)
            first, size = edges[:-1][later[edges[:-1]]], np.diff(edges)[later[edges[:-1]]]
            of = stretch[first]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids[of]), pa.array(at[of] + starts[first] - offsets[of]), pa.array(size.astype(np.int32))], ["doc_id", "at", "n"])

    ordered = contents.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "at")
    return ordered.mapInArrow(run, "doc_id long, at long, n int")


def _counted_repeats(docs: DataFrame) -> DataFrame:
    """As :func:`_sorted_repeats`, for strings of any number, by their hashes."""
    strings = materialize(_strings(docs), "strings")
    owners = strings.groupBy("left", "right").agg(F.min(F.struct("doc_id", "at")).alias("owner"), F.count(F.lit(1)).alias("times")).where("times > 1")
    return strings.join(owners, ["left", "right"]).where(F.struct("doc_id", "at") != F.col("owner")).select("doc_id", "at", F.lit(1).alias("n"))


def _joined_runs(runs: DataFrame) -> DataFrame:
    """Per document its runs in order, those joined that cover neighbouring bytes: lists ``at`` and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("runs")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            rows, parts = np.repeat(np.arange(len(sizes)), sizes), lists.flatten()
            at, end = parts.field("at").to_numpy(), parts.field("at").to_numpy() + parts.field("n").to_numpy()
            new = np.ones(len(at) + 1, dtype=bool)
            new[1:-1] = (rows[1:] != rows[:-1]) | (at[1:] >= end[:-1] + LENGTH)
            first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
            offsets = pa.array(np.searchsorted(rows[first], np.arange(len(sizes) + 1)).astype(np.int32))
            joined = (pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int64))) for x in (at[first], end[last] - at[first]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *joined], ["doc_id", "at", "n"])

    ordered = runs.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("at", "n"))).alias("runs"))
    return ordered.mapInArrow(run, "doc_id long, at array<long>, n array<long>")


def _shared_stretches(docs: DataFrame) -> DataFrame:
    every = materialize(_anchored(docs), "stretches")
    shared = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("anchor")
    return every.join(shared, "anchor")


def _find_repeats(docs: DataFrame, max_bucket: int) -> DataFrame:
    """Per document, the starts of repeated strings: ``at`` and the number ``n`` of neighbouring ones from there."""
    every = materialize_last(docs.sparkSession, lambda: _shared_stretches(docs), "shared-stretches")
    firsts = materialize(every.groupBy("anchor", "whole").agg(F.min(F.struct("doc_id", "at", "n")).alias("first")), "first-stretches")
    copies = every.join(firsts, ["anchor", "whole"]).where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("at") != F.col("first.at"))).select("doc_id", "at", "n")
    kinds = materialize(firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "buckets")

    def listed(buckets: DataFrame) -> DataFrame:
        parts = firsts.join(buckets, "anchor").groupBy("first.doc_id").agg(F.collect_list(F.struct("first.at", "first.n", "anchor")).alias("parts"))
        return docs.join(broadcast_if_small(parts)[0], "doc_id")

    found = copies.union(materialize(_sorted_repeats(_contents(listed(kinds.where(F.col("kinds") <= max_bucket)))), "sorted-repeats"))
    large = kinds.where(F.col("kinds") > max_bucket)
    if not large.isEmpty():
        found = found.union(_counted_repeats(listed(large)))
    return _joined_runs(found)


def remove_repeats(docs: DataFrame, keep_text: bool = False, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans, kept_sha256 and, with ``keep_text``, the bytes left (``kept``)."""
    docs = docs.select("doc_id", "text")
    cuts, _ = hint_if_small(materialize_last(docs.sparkSession, lambda: _find_repeats(docs, max_bucket), "repeats"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block, found = Block(batch.column("text")), []
            for i in range(block.rows):
                data = block.data[block.offsets[i] : block.offsets[i + 1]]
                gone = np.zeros(len(data) + 1, np.int64)
                if batch.column("at")[i].is_valid:
                    at, n = (np.asarray(batch.column(c)[i].values) for c in ("at", "n"))
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + n + LENGTH - 1, -1)
                gone = np.cumsum(gone[:-1]) > 0
                left = data[~gone].tobytes()
                found.append((len(data), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(left).hexdigest(), left if keep_text else None))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, t) for x, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    out = docs.join(cuts, "doc_id", "left").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return out if keep_text else out.drop("kept")
