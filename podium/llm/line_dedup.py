"""Keep one of each group of near-identical lines across all documents.

Lines are compared as sets of character shingles, A-Z as a-z. Lines that share a band of their MinHash
signatures form a list. All members of a list are first compared with two leaders; members that are then still
in different groups are compared with each other. Whole sets decide, and union-find joins the links to groups.
The first line of a group, by document and place, stays; the others are cut out of their documents.

A null text stays null. Lines of white space alone are never cut. Rows that repeat a doc_id must repeat its
text; they get the same cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.components import connected_components
from podium.llm.text import SPACES, Block, blocks, byte_set, mix, text_buffers
from podium.operators.lookup import broadcast_if_small, hint_if_small, materialize, materialize_last

#: Characters in a shingle, and the least similarity of linked lines as a fraction.
SHINGLE = 5
SIMILARITY = (4, 5)
#: Bands of a signature and MinHash values in a band: a pair at the least similarity shares a band in 99.7 of 100
#: cases, lines that are half alike in 38, and those that share a tenth of their shingles in fewer than 1 of 5,000.
BANDS, ROWS = 15, 5
#: 64-bit words of a line's parity bits: for all lines with a list, and for those in lists that two leaders don't settle.
PARITY_WORDS, MANY_WORDS = 8, 32
#: Members of a long list that one task compares with as many others.
SLICE = 4096

_LINE_END = byte_set((10, 10))
_SEEDS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, row and hash of each line with a word."""
    a, b, rows = block.spans(_LINE_END)
    words = np.concatenate([[0], np.cumsum(~SPACES[block.data])])
    some = words[b] > words[a]
    a, b = a[some], b[some]
    return a, b, rows[some], block.hashes(a, b, fold=True)


def _char_starts(block: Block) -> np.ndarray:
    return np.append(np.flatnonzero((block.data & 0xC0) != 0x80), len(block.data))


def _bands(block: Block, a: np.ndarray, b: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Band keys of the lines from ``a`` to ``b`` with hashes ``lines``; a line shorter than a shingle is one."""
    chars = _char_starts(block)
    grams = np.zeros(len(chars), np.uint32)
    if len(chars) > SHINGLE:
        grams[:-SHINGLE] = block.hashes(chars[:-SHINGLE], chars[SHINGLE:], fold=True) >> np.uint64(32)
    low, high = np.searchsorted(chars, a), np.searchsorted(chars, b)
    short = high - low < SHINGLE
    whole = (lines[short] >> np.uint64(32)).astype(np.uint32)
    # every other range is a line's shingles, those between are of no use
    ranges = np.column_stack([low, np.maximum(high - SHINGLE, low) + 1]).reshape(-1)
    bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(a), axis=0)
    hashed = np.empty_like(grams)
    for i, seed in enumerate(_SEEDS if len(a) else ()):
        least = np.minimum.reduceat(np.multiply(grams, seed, out=hashed), ranges)[::2]
        least[short] = whole * seed
        bands[:, i // ROWS] = mix(bands[:, i // ROWS] + least)
    return bands


def _signatures(docs: DataFrame) -> DataFrame:
    """Every line: doc_id, at (its first byte), end, line (hash) and bands; only the first in a block has bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block = Block(batch.column("text"))
            a, b, rows, keys = _lines(block)
            _, first = np.unique(keys, return_index=True)
            first.sort()
            bands = _bands(block, a[first], b[first], keys[first])
            sizes = np.zeros(len(a), np.int32)
            sizes[first] = BANDS
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(rows)), pa.array(a - block.offsets[rows]), pa.array(b - block.offsets[rows]), pa.array(keys.view(np.int64)),
                pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1).view(np.int64)))], ["doc_id", "at", "end", "line", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, at long, end long, line long, bands array<long>")


def _line_texts(docs: DataFrame) -> DataFrame:
    """The lines that start at ``places``: id (hash), item (the line) and mark (the size n of its set and its parity bits).

    Texts take an eighth of the room of their sets.
    """
    words = [f"p{k}" for k in range(PARITY_WORDS)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            lines = []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
                raw = text.encode()
                lines += [raw[at : end if (end := raw.find(b"\n", at)) >= 0 else None] for at in places]
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()).cast(pa.string())], ["item"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(cut(batches), "item"):
            items = part.column("item")
            block = Block(items)
            keys, (n, bits) = block.hashes(block.offsets[:-1], block.offsets[1:], fold=True), _parities(items, PARITY_WORDS)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), items, pa.array(n), *[pa.array(b.view(np.int64)) for b in bits.T.copy()]], ["id", "item", "n", *words])

    found = docs.select("text", "places").mapInArrow(run, "id long, item string, n long, " + ", ".join(f"{w} long" for w in words))
    return found.select("id", "item", F.struct("n", *words).alias("mark"))


def _line_sets(lines: pa.Array) -> np.ndarray:
    """The distinct shingles of all lines in order: a line's place in the upper 20 bits, 44 bits of hash below."""
    block = Block(lines)
    chars = _char_starts(block)
    low, high = np.searchsorted(chars, block.offsets[:-1]), np.searchsorted(chars, block.offsets[1:])
    n = np.maximum(high - low - SHINGLE + 1, 1)
    at = np.arange(int(n.sum())) + np.repeat(low - np.cumsum(n) + n, n)
    grams = block.hashes(chars[at], chars[np.minimum(at + SHINGLE, np.repeat(high, n))], fold=True)
    keys = np.repeat(np.arange(block.rows, dtype=np.uint64) << np.uint64(44), n) | grams >> np.uint64(20)
    keys.sort()
    return keys[np.append(True, keys[1:] != keys[:-1])]


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``texts`` with one of the ``ids``; if these are few, no other text is shuffled."""
    return texts.join(broadcast_if_small(ids.distinct())[0], "id", "left_semi")


def _check_lines(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The stored ``pairs`` (a, b) of lines whose whole sets are similar enough."""
    top, bottom = SIMILARITY

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(blocks(batches, "x"), "y"):
            both = np.concatenate([_line_sets(batch.column("x")), _line_sets(batch.column("y"))])
            both.sort(kind="stable")
            total = np.bincount((both >> np.uint64(44)).astype(np.int64), minlength=batch.num_rows)
            common = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(44)).astype(np.int64), minlength=batch.num_rows)
            yield batch.select(["a", "b"]).filter(pa.array(bottom * common >= top * (total - common)))

    texts = _texts_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    left = pairs.join(texts.select(F.col("id").alias("a"), F.col("item").alias("x")), "a")
    return left.join(texts.select(F.col("id").alias("b"), F.col("item").alias("y")), "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _parities(lines: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The size of each line's set and a row of bits, each the parity of the number of shingles that fall there."""
    keys = _line_sets(lines)
    # sorted shingles of one word of bits stand together: a line's place and the first bits of the hash name the word
    word = (keys >> np.uint64(45 - words.bit_length())).astype(np.int64)
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    bits = np.zeros(len(lines) * words, np.uint64)
    if len(keys):
        bits[word[starts]] = np.bitwise_xor.reduceat(np.uint64(1) << (keys & np.uint64(63)), starts)
    ends = np.searchsorted(keys, np.arange(1, len(lines) + 1, dtype=np.uint64) << np.uint64(44))
    return np.diff(ends, prepend=0), bits.reshape(-1, words)


def _may_link(x: str, y: str) -> Column:
    """Whether the marks ``x`` and ``y`` allow a link: two sets differ in at least as many shingles as parity bits."""
    top, bottom = SIMILARITY
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    differ = sum(F.bit_count(F.col(f"{x}.p{k}").bitwiseXOR(F.col(f"{y}.p{k}"))) for k in range(PARITY_WORDS))
    return (bottom * F.least(n, m) >= top * F.greatest(n, m)) & ((bottom + top) * differ <= (bottom - top) * (n + m))


def _long_marks(texts: DataFrame) -> DataFrame:
    """Of each line its id, the size n of its set and a longer row of parity bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "item"):
            n, bits = _parities(batch.column("item"), MANY_WORDS)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n), pa.array([row.tobytes() for row in bits], pa.binary())], ["line", "n", "bits"])

    return texts.mapInArrow(run, "line long, n long, bits binary")


def _meet(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of lines that may be similar: in each run of equal ``key``, ``i`` and ``j``, those ``outside`` and all others."""
    top, bottom = SIMILARITY
    key, i, j, line, component, n = (batch.column(c).to_numpy() for c in ("key", "i", "j", "line", "component", "n"))
    outside = batch.column("outside").to_numpy(zero_copy_only=False)
    bits = text_buffers(batch.column("bits"))[0].view(np.uint64).reshape(-1, MANY_WORDS)
    new = np.flatnonzero((key[1:] != key[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])) + 1
    for low, high in zip([0, *new], [*new, len(key)]):
        few, many = low + np.flatnonzero(outside[low:high]), low + np.flatnonzero(~outside[low:high])
        step = max(1, 2**15 // max(len(many), 1))
        for start in range(0, len(few), step):
            some = few[start : start + step]
            least, most = np.minimum.outer(n[some], n[many]), np.maximum.outer(n[some], n[many])
            x, y = np.nonzero(np.not_equal.outer(component[some], component[many]) & (bottom * least >= top * most))
            x, y = some[x], many[y]
            differ = np.bitwise_count(bits[x] ^ bits[y]).sum(axis=1, dtype=np.int64)
            near = (bottom + top) * differ <= (bottom - top) * (n[x] + n[y])
            a, b = line[x[near]], line[y[near]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _pairs_apart(members: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``members`` (key, line) of one list that are in different ``groups`` and may be similar.

    At least one line of such a pair is outside the list's largest group, so only those lines meet all others.
    """
    placed = materialize(members.join(groups, "line", "left").withColumn("component", F.coalesce("component", "line")), "placed-lines")
    sizes = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    apart = sizes.groupBy("key").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"))
    apart = apart.where("groups > 1").select("key", "largest", F.ceil(F.col("n") / SLICE).cast("int").alias("slices"))
    placed = materialize(placed.join(apart, "key"), "open-lists")
    marks = _long_marks(_texts_of(texts, placed.select(F.col("line").alias("id"))).select("id", "item"))
    placed = placed.join(marks, "line").withColumn("slice", F.pmod(F.xxhash64("line"), "slices").cast("int"))
    # every slice of a list meets the lines outside in every slice, each two in a run of their own
    outside = F.array(F.lit(False), F.when(F.col("component") != F.col("largest"), True))
    placed = placed.withColumn("outside", F.explode(outside)).where("outside is not null").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    i, j = (F.when(F.col("outside"), F.col(x)).otherwise(F.col(y)) for x, y in (("other", "slice"), ("slice", "other")))
    placed = placed.select("key", i.alias("i"), j.alias("j"), "line", "component", "n", "bits", "outside")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in (b for b in batches if b.num_rows):
            last = [batch.column(c)[-1].as_py() for c in ("key", "i", "j")]
            same = np.logical_and.reduce([batch.column(c).to_numpy() == v for c, v in zip(("key", "i", "j"), last)])
            start = int(np.argmax(same))
            if start or rest and [rest[-1].column(c)[-1].as_py() for c in ("key", "i", "j")] != last:
                yield from _meet(pa.concat_batches([*rest, batch.slice(0, start)]))
                rest = []
            rest.append(batch.slice(start))
        if rest:
            yield from _meet(pa.concat_batches(rest))

    pairs = placed.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(run, "a long, b long")
    return materialize(pairs.distinct(), "line-candidates")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places of the lines to cut: doc_id and places (at and end of each, in order), for every text that loses one."""
    lines = materialize(_signatures(docs), "lines")
    firsts = lines.groupBy("line").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = materialize(firsts, "distinct-lines")
    # one shuffle serves both the members of a list and its leaders
    banded = lines.where(F.size("bands") > 0).select("line", F.explode("bands").alias("key")).repartition("key")
    # the key gives each list an order of its own: a line in several lists meets other leaders in each
    place = F.col("line").bitwiseXOR(F.col("key"))
    lists = banded.groupBy("key").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low < high")
    lists = lists.select("key", *[F.col(c).bitwiseXOR(F.col("key")).alias(c) for c in ("low", "high")])
    listed = materialize(banded.join(lists.hint("shuffle_hash"), "key"), "listed-lines")
    # two leaders for each list leave fewer groups to compare afterwards than one
    pairs = listed.select(F.explode(F.array("low", "high")).alias("a"), F.col("line").alias("b")).where("a <> b")
    pairs = materialize(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-candidates")
    wanted = firsts.join(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct(), "line")
    wanted = wanted.select("first.doc_id", "first.at").groupBy("doc_id").agg(F.collect_list("at").alias("places"))
    texts = materialize(_line_texts(docs.select("doc_id", "text").join(broadcast_if_small(wanted)[0], "doc_id")), "line-texts")
    marks, _ = hint_if_small(texts.select("id", "mark"))
    marked = pairs.join(marks.select(F.col("id").alias("a"), F.col("mark").alias("a_mark")), "a").join(marks.select(F.col("id").alias("b"), F.col("mark").alias("b_mark")), "b")
    pairs = materialize(marked.where(_may_link("a_mark", "b_mark")).select("a", "b"), "line-candidates")
    links = materialize(_check_lines(pairs, texts), "line-links")
    groups = connected_components(links).select(F.col("node").alias("line"), "component")
    # the leaders have met all others of their lists
    members = listed.where("line <> low and line <> high").select("key", "line").distinct()
    more = materialize(_check_lines(_pairs_apart(members, groups, texts), texts), "line-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more)).select(F.col("node").alias("line"), "component")
    # a line that stands once and is like no other is never cut
    grouped = firsts.join(groups, "line", "left").where("n > 1 or component is not null").withColumn("component", F.coalesce("component", "line"))
    grouped = materialize(grouped, "line-groups")
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"))
    keepers, _ = broadcast_if_small(grouped.join(kept, "component").select("line", "kept"))
    cut = lines.select("doc_id", "at", "end", "line").join(keepers, "line").where(F.struct("doc_id", "at") != F.col("kept"))
    return cut.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("at", "end"))).alias("places"))


def _without(text: Column, places: Column) -> Column:
    """``text`` without the lines at ``places`` and one line end for each."""
    size = F.octet_length(text).cast("long")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(places, lambda p: p["end"] + 1))
    ends = F.concat(F.transform(places, lambda p: p["at"]), F.array(size))
    spans = F.zip_with(starts, ends, lambda a, b: F.struct((a + 1).cast("int").alias("at"), F.greatest(b - a, F.lit(0)).cast("int").alias("size")))
    # the text's bytes are a variable of the outer function, so that they are not copied for every span
    join = lambda raw: F.array_join(F.transform(spans, lambda s: F.substring(raw, s["at"], s["size"]).cast("string")), "")
    left = F.transform(F.array(text.cast("binary")), join)[0]
    return F.when(F.element_at(places, -1)["end"] < size, left).otherwise(F.regexp_replace(left, r"\n\z", ""))


def cut_lines(docs: DataFrame) -> DataFrame:
    """All documents with their columns, repeated lines cut from ``text``, with n_lines (lines with a word) and n_cut.

    A text of which nothing is left becomes empty.
    """
    places, _ = hint_if_small(materialize_last(docs.sparkSession, lambda: repeated_lines(docs), "repeated-lines"))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_cut", "places")]
    kept = {"text": F.when(F.col("places").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("places"))).alias("text")}
    n_lines = F.coalesce(F.regexp_count("text", F.lit(r"\S[^\n]*")), F.lit(0)).cast("long")
    joined = docs.select(*columns).join(places, "doc_id", "left")
    return joined.select(*[kept.get(c, c) for c in columns], n_lines.alias("n_lines"), F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_cut"))
