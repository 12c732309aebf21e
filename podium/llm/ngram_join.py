"""Link documents whose sets of word shingles are similar, with a size-aware heavy-light join.

Two sets with a Jaccard similarity of at least 0.8 share most of their elements, so in any common order of
elements their first few hold common ones. Elements are ordered by how many documents have them, rarest
first, as counted over all documents in a sketch of fixed size. A small set is found by every pair of
elements from its beginning, a large one by scanning the lists of single elements; where one ends and the
other begins is the size at which the expected work is least. Sets near the boundary do both.

Equal sets are one node. A list with many members first links them all to one leader; only members that are
still in different components afterwards are compared with each other. Each set has a row of bits, each the
parity of the number of its elements that fall there: two sets differ in at least as many elements as bits, so
a pair with too many different bits is dropped before its texts are read. A short row serves for pairs within a
list, a longer one, which grows with the set, for those that pass. Every other candidate is checked on its whole
texts, and no link that joins two components is lost.

A null text, or one without words, has an empty set and is alone. A text of fewer words than a shingle has
one element. Rows that repeat a doc_id must repeat its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.components import connected_components
from podium.llm.text import SPACES, Block, blocks, mix, ngrams
from podium.operators.lookup import broadcast_if_small, materialize, materialize_last

#: Words in a shingle, and the least similarity of a link as a fraction.
SHINGLE = 5
SIMILARITY = (4, 5)
#: Counters of the frequency sketch, in parts that are summed apart.
SKETCH_SIZE, SKETCH_PARTS = 1 << 20, 64
#: No set larger than this is found by subsets.
MOST_FOR_SUBSETS = 64
#: 64-bit words of a set's short row of parity bits, a power of two.
PARITY_WORDS = 8


def shingle_sets(block: Block, n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all rows, sorted within each row, and each row's number of them."""
    a, b, rows = block.spans(SPACES)
    words, counts = block.hashes(a, b, fold=True), block.per_row(rows)
    grams, first = ngrams(words, rows, n)
    owner = rows[first]
    for row in np.flatnonzero((counts > 0) & (counts < n)):
        at = np.searchsorted(rows, row)
        whole = words[at : at + counts[row]]
        grams = np.append(grams, mix(np.bitwise_xor.reduce(mix(whole + np.arange(1, len(whole) + 1, dtype=np.uint64)), keepdims=True)))
        owner = np.append(owner, row)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.bincount(owner[new], minlength=block.rows)


def _summaries(docs: DataFrame) -> DataFrame:
    """A row for each document (doc_id, n, two sums that identify its set) and the parts of each task's sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(SKETCH_SIZE, np.uint32)
        names = ["doc_id", "n", "f", "g", "part", "counts"]
        for batch in blocks(batches):
            grams, sizes = shingle_sets(Block(batch.column("text")))
            sketch += np.bincount((grams % np.uint64(SKETCH_SIZE)).astype(np.int64), minlength=SKETCH_SIZE).astype(np.uint32)
            ends = np.cumsum(sizes)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + np.uint64(k)), dtype=np.uint64)]) for k in (1, 2)]
            f, g = ((s[ends] - s[ends - sizes]).view(np.int64) for s in sums)
            n = len(sizes)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(f), pa.array(g), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
        if sketch.any():
            parts = np.split(sketch, SKETCH_PARTS)
            empty = pa.nulls(SKETCH_PARTS, pa.int64())
            yield pa.RecordBatch.from_arrays([empty] * 4 + [pa.array(range(SKETCH_PARTS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, f long, g long, part int, counts binary")


def _sketch(summaries: DataFrame) -> np.ndarray:
    """The summed sketch; its size is fixed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())], ["part", "counts"])

    rows = summaries.where("part is not null").select("part", "counts").repartition("part").mapInArrow(run, "part int, counts binary").collect()
    sums = {r["part"]: np.frombuffer(r["counts"], np.int64) for r in rows}
    return np.concatenate([sums[p] for p in sorted(sums)]) if sums else np.zeros(SKETCH_SIZE, np.int64)


def _parities(grams: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """For each set, whether an odd number of its elements falls on each bit: in a short row, and in one of at least two bits an element.

    The number of bits is a power of two, and a row folded in half is the row of half as many bits.
    """
    words = np.maximum(PARITY_WORDS, 1 << np.ceil(np.log2(np.maximum(sizes, 1) / 32)).clip(0).astype(np.int64))
    ends = np.cumsum(words)
    bits = np.zeros(words.sum(), np.uint64)
    place = (grams >> np.uint64(32)).astype(np.int64)
    np.bitwise_xor.at(bits, (ends - words)[rows] + place // 64 % words[rows], np.uint64(1) << (place % 64).astype(np.uint64))
    short = np.bitwise_xor.reduceat(bits.reshape(-1, PARITY_WORDS), (ends - words) // PARITY_WORDS) if len(sizes) else bits
    offsets = np.concatenate([[0], ends])
    long = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets * 8), pa.py_buffer(bits)])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * PARITY_WORDS), pa.array(short.ravel().view(np.int64))), long.cast(pa.binary())


def _beginnings(docs: DataFrame, sketch: np.ndarray) -> DataFrame:
    """Of each set, its rarest elements in order (one more than a link needs), the number of their pairs and its rows of parity bits."""
    top, bottom = SIMILARITY
    usual = int(np.median(sketch))
    rank = np.minimum(np.maximum(sketch - usual, 0), 2**31 - 1).astype(np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            grams, sizes = shingle_sets(Block(batch.column("text")))
            rows = np.repeat(np.arange(len(sizes)), sizes)
            often = rank[(grams % np.uint64(SKETCH_SIZE)).astype(np.int64)]
            order = np.lexsort((grams, often, rows))
            take = np.minimum(sizes - -(-top * sizes // bottom) + 2, sizes)
            place = np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            chosen = order[place < take[rows]]
            offsets = np.concatenate([[0], np.cumsum(take)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(take * (take - 1) / 2), pa.ListArray.from_arrays(pa.array(offsets), pa.array(grams[chosen].view(np.int64))), *_parities(grams, rows, sizes)],
                                             ["id", "n", "subsets", "first", "parity", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "id long, n long, subsets double, first array<long>, parity array<long>, bits binary")


def _boundary(sets: DataFrame) -> int:
    """Largest size of sets that are found by subsets: where the summed expected work is least.

    Scanning costs what the lists of single elements hold. How many documents have an element says little about
    that: a passage found everywhere is at the beginning of hardly any set.
    """
    top, bottom = SIMILARITY
    members = sets.where(top * F.col("n") <= bottom * MOST_FOR_SUBSETS).select("n", F.explode(_singles()).alias("key")).groupBy("key", "n").agg(F.count(F.lit(1)).alias("d"))
    scans = members.join(members.groupBy("key").agg(F.sum("d").alias("members")), "key").groupBy("n").agg(F.sum(F.col("d") * F.col("members").cast("double")).alias("work"))
    scan = dict(scans.collect())  # at most one row for each size
    subsets = dict(sets.where(F.col("n") <= MOST_FOR_SUBSETS).groupBy("n").agg(F.sum("subsets")).collect())
    work = np.cumsum([0.0] + [subsets.get(n, 0.0) - scan.get(n, 0.0) for n in range(1, MOST_FOR_SUBSETS + 1)])
    return int(np.argmin(work))


def _singles() -> Column:
    """The elements by which a set is found alone."""
    return F.slice("first", 1, F.greatest(F.size("first") - 1, F.lit(1)))


def _lists(sets: DataFrame, boundary: int) -> DataFrame:
    """The lists in which each set is found: key and id."""
    top, bottom = SIMILARITY
    heavy = sets.where(bottom * F.col("n") >= top * boundary).select(F.explode(_singles()).alias("key"), "id")
    light = sets.where(F.col("n") <= boundary).select(F.explode(F.expr(
        "flatten(transform(first, (x, i) -> transform(slice(first, i + 2, size(first)), y -> xxhash64(least(x, y), greatest(x, y)))))")).alias("key"), "id")
    return heavy.unionByName(light)


def _open_lists(lists: DataFrame, found: DataFrame) -> DataFrame:
    """The lists (key, id) whose members lie in different components, with each member's component."""
    placed = lists.join(found.withColumnRenamed("node", "id"), "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    return placed.join(apart, "key", "left_semi")


def _may_link(x: str, y: str) -> Column:
    """Whether the sizes and parity bits of the sets ``x`` and ``y`` (structs of n and parity) allow a link."""
    top, bottom = SIMILARITY
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    differ = sum(F.bit_count(F.col(f"{x}.parity")[i].bitwiseXOR(F.col(f"{y}.parity")[i])) for i in range(PARITY_WORDS))
    return (bottom * F.least(n, m) >= top * F.greatest(n, m)) & ((bottom + top) * differ <= (bottom - top) * (n + m))


def _few_differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b), of sets with sizes that allow a link, whose long rows of parity bits allow it too."""
    top, bottom = SIMILARITY

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for size, x, y in zip(batch.column("size").to_pylist(), batch.column("x"), batch.column("y")):
                short, long = sorted((np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)), key=len)
                differ = int(np.bitwise_count(short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)).sum())
                keep.append((bottom + top) * differ <= (bottom - top) * size)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda node, bits: sets.select(F.col("id").alias(node), F.col("n").alias(f"{node}_n"), F.col("bits").alias(bits))
    both = pairs.join(side("a", "x"), "a").join(side("b", "y"), "b")
    return both.select("a", "b", (F.col("a_n") + F.col("b_n")).alias("size"), "x", "y").mapInArrow(run, "a long, b long")


def _links(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The stored ``pairs`` (a, b) of documents whose sets are similar enough.

    Texts travel to their pairs, since their sets take several times the room.
    """
    top, bottom = SIMILARITY

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "x"):
            (x, x_sizes), (y, y_sizes) = (shingle_sets(Block(batch.column(c))) for c in ("x", "y"))
            keep = []
            for mine, other in zip(np.split(x, np.cumsum(x_sizes)[:-1]), np.split(y, np.cumsum(y_sizes)[:-1])):
                both = np.concatenate([mine, other])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(bottom * common >= top * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids, small = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = docs.join(ids, "doc_id", "left_semi") if small else docs
    left = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a")
    return left.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("y")), "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Each document's doc_id, n_shingles and component_id, the smallest doc_id that links lead to."""
    return materialize_last(docs.sparkSession, lambda: _group_documents(docs), "similar-documents")


def _group_documents(docs: DataFrame) -> DataFrame:
    docs = docs.select("doc_id", "text")
    summaries = materialize(_summaries(docs), "set-summaries")
    members = summaries.where("part is null")
    classes = members.where("n > 0").groupBy("n", "f", "g").agg(F.min("doc_id").alias("id"))
    classes = materialize(classes, "set-classes")
    # a set that only one size of near neighbours could match still has to be looked at, so all classes go on
    copies, small = broadcast_if_small(members.join(classes, ["n", "f", "g"]).where("doc_id <> id").select("doc_id").distinct())
    # texts are never shuffled to leave out copies: if these are many, their sets are left out instead
    sets = _beginnings(docs.join(copies, "doc_id", "left_anti") if small else docs, _sketch(summaries)).where("n > 0")
    sets = materialize(sets if small else sets.join(copies.withColumnRenamed("doc_id", "id"), "id", "left_anti"), "set-beginnings")
    # one shuffle serves both the members of a list and their number
    lists = _lists(sets, _boundary(sets)).repartition("key")
    shared = lists.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("id").alias("leader")).where("members > 1")
    lists = materialize(lists.join(shared, "key").select("key", "id", "leader"), "shared-lists")

    marks = sets.select("id", F.struct("n", "parity").alias("mark"))
    marked = lambda rows, side: rows.join(marks.select(F.col("id").alias(side), F.col("mark").alias(f"{side}_mark")), side)
    first = lists.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    first = marked(marked(first, "a"), "b").where(_may_link("a_mark", "b_mark")).select("a", "b")
    first = materialize(_few_differences(first, sets), "candidates")
    links = materialize(_links(first, docs), "set-links")
    found = connected_components(links)

    # lists whose members are still apart: compare across components
    placed = _open_lists(lists, found).select("key", "id", "component")
    placed = materialize(marked(placed.withColumnRenamed("id", "a"), "a"), "open-lists")
    other = placed.select("key", F.col("a").alias("b"), F.col("a_mark").alias("b_mark"), F.col("component").alias("other"))
    rest = placed.join(other, "key").where((F.col("component") < F.col("other")) & _may_link("a_mark", "b_mark"))
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    rest = materialize(_few_differences(rest, sets), "candidates")
    found = connected_components(links.union(_links(rest, docs)))

    named = classes.join(found.withColumnRenamed("node", "id"), "id", "left").select("n", "f", "g", F.coalesce("component", "id").alias("component"))
    return members.join(named, ["n", "f", "g"], "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
