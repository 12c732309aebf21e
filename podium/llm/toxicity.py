"""Toxicity scores from gradient-boosted trees over dense features of whole texts.

The features are rates: words that start like words typical of toxic training texts, listed insults, how
close both stand to words that address the reader, capitals, exclamation and obfuscated words. The word
starts are learned from labelled texts and kept as hashes with a weight. The trees are trained on features
whose word starts came from the other half of the training texts, and isotonic regression, fitted on
texts that neither step has seen, turns their probability into the score.

A null or empty text gets the score of a text in which nothing was found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.text import LETTERS, SPACES, Block, blocks, byte_set
from podium.operators.lookup import materialize

#: Most labelled texts used for training; beyond it, an even sample by hash.
MAX_TRAINING_ROWS = 20_000
#: Most word starts kept, strongest first.
MAX_STARTS = 5_000
#: Lengths in bytes of the word starts that are compared; the last stands for whole words.
START_BYTES = (4, 5, 6, 7, 9, 64)
#: Least likelihood ratio (G) of a word start: one in a million by chance.
MIN_EVIDENCE = 24.0
#: Plain insults, in lower case.
INSULTS = ["bastard", "clown", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless",
           "abschaum", "arschloch", "dumm", "trottel", "versager", "connard", "débile", "imbécile", "ordure", "basura", "estúpido", "idiota", "imbécil", "inútil"]
#: Words that address the reader, in lower case.
ADDRESS = ["you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te", "toi", "ton", "ta", "vous", "votre", "tú", "ti", "usted", "ustedes", "vosotros"]

FEATURES = ["start_rate", "start_weight", "top_weight", "distinct_starts", "insult_rate", "near_address", "capital_rate", "exclaim_rate", "obfuscated_rate"]

_MARKS = byte_set((0x21, 0x21), (0x3F, 0x3F))
_DIGITS_SIGNS = byte_set((0x23, 0x26), (0x2A, 0x2B), (0x30, 0x39), (0x40, 0x40), (0x5F, 0x5F), (0x7C, 0x7C))
_CAPITALS = byte_set((0x41, 0x5A))
#: Bytes that end a word here: white space and common punctuation.
_BREAKS = SPACES | byte_set((0x21, 0x22), (0x27, 0x29), (0x2C, 0x2F), (0x3A, 0x3B), (0x3F, 0x3F))


def _word_keys(words: list[str]) -> np.ndarray:
    block = Block(pa.array(words))
    return np.unique(block.hashes(block.offsets[:-1], block.offsets[1:], fold=True))


def _among(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Position in the sorted ``table`` of each key, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _starts(block: Block, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: hashes of the words' starts, and the words that are long enough to have one."""
    for low, n in zip((0, *START_BYTES), START_BYTES):
        long = np.flatnonzero(b - a > low)
        yield block.hashes(a[long], np.minimum(a[long] + n, b[long]), fold=True), long


def _features(block: Block, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    a, b, rows = block.spans(_BREAKS)
    weight, which = np.zeros(len(a)), np.full(len(a), -1)
    for hashes, long in _starts(block, a, b):
        at = _among(hashes, keys)
        found = np.where(at >= 0, weights[at] if len(weights) else 0.0, 0.0)
        better = found > weight[long]
        weight[long[better]], which[long[better]] = found[better], at[better]
    whole = block.hashes(a, b, fold=True)
    insult, address = _among(whole, _word_keys(INSULTS)) >= 0, np.flatnonzero(_among(whole, _word_keys(ADDRESS)) >= 0)
    bad = (weight > 0) | insult
    near = np.zeros(len(a) + 1, np.int64)
    np.add.at(near, np.maximum(address - 4, np.searchsorted(rows, rows[address])), 1)
    np.add.at(near, np.minimum(address + 5, np.searchsorted(rows, rows[address], side="right")), -1)
    n, size = np.maximum(block.per_row(rows), 1), np.maximum(np.diff(block.offsets), 1)
    count = lambda flags: block.per_row(block.row_of(np.flatnonzero(flags)))
    letter, odd = LETTERS[block.data], _DIGITS_SIGNS[block.data]
    inner = np.zeros(len(block.data), dtype=bool)
    inner[1:-1] = letter[:-2] & odd[1:-1] & letter[2:]
    top = np.zeros(block.rows)
    np.maximum.at(top, rows, weight)
    hit = which >= 0
    distinct = np.unique(rows[hit] * (len(keys) + 1) + which[hit]) // (len(keys) + 1)
    return np.column_stack([
        block.per_row(rows[weight > 0]) / n, np.bincount(rows, weight, block.rows) / n, top, block.per_row(distinct), block.per_row(rows[insult]) / n,
        block.per_row(rows[bad & (np.cumsum(near[:-1]) > 0)]) / n, count(_CAPITALS[block.data]) / np.maximum(count(letter), 1), count(_MARKS[block.data]) / size, count(inner) / n,
    ])


def featurise(docs: DataFrame, starts: tuple[np.ndarray, np.ndarray], keep: dict[str, str]) -> DataFrame:
    """The columns named in ``keep`` (name: type) and :data:`FEATURES` of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = _features(Block(batch.column("text")), *starts)
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in keep}, **{c: pa.array(found[:, i]) for i, c in enumerate(FEATURES)}})

    schema = ", ".join([f"`{c}` {t}" for c, t in keep.items()] + [f"{c} double" for c in FEATURES])
    return docs.select(*keep, "text").mapInArrow(run, schema)


def learn_starts(training: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Word starts typical of toxic texts, with their log-odds: from part 0, from part 1, and from both.

    ``training`` has text, toxic (0 or 1) and part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block = Block(batch.column("text"))
            a, b, rows = block.spans(_BREAKS)
            group = np.asarray(batch.column("part")) * 2 + np.asarray(batch.column("toxic"))
            found = []
            for hashes, long in _starts(block, a, b):
                order = np.lexsort((rows[long], hashes))
                h, r = hashes[order], rows[long][order]
                new = np.ones(len(h), dtype=bool)
                new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
                found.append((h[new], group[r[new]]))
            hashes, groups = (np.concatenate(x) for x in zip(*found))
            keys, at = np.unique(hashes, return_inverse=True)
            counts = np.bincount(at * 4 + groups, minlength=4 * len(keys)).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *(pa.array(counts[:, i]) for i in range(4))], ["key", "c0", "t0", "c1", "t1"])

    sums = training.select("text", "toxic", "part").mapInArrow(run, "key long, c0 long, t0 long, c1 long, t1 long")
    sums = materialize(sums.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("c0", "t0", "c1", "t1")]).where("t0 + t1 >= 3"), "word-starts")
    sizes = {(r["part"], r["toxic"]): r["count"] for r in training.groupBy("part", "toxic").count().collect()}
    out = {}
    for name, parts in (("0", (0,)), ("1", (1,)), ("both", (0, 1))):
        bad, good = (sum(sizes.get((p, x), 0) for p in parts) for x in (1, 0))
        t, c = (sum((F.col(f"{x}{p}") for p in parts), F.lit(0)) for x in "tc")
        share, n = bad / max(bad + good, 1), t + c
        term = lambda k, e: F.when(k > 0, k * F.log(k / e)).otherwise(0.0)
        evidence = 2 * (term(t, n * share) + term(c, n * (1 - share)))
        odds = F.log((t + 0.5) / (bad + 1)) - F.log((c + 0.5) / (good + 1))
        rows = sums.select("key", evidence.alias("g"), odds.alias("odds")).where((F.col("g") >= MIN_EVIDENCE) & (F.col("odds") > 1)).orderBy(F.desc("g"), "key").limit(MAX_STARTS).collect() if bad and good else []
        keys = np.array([r["key"] for r in rows], np.int64).view(np.uint64)
        order = np.argsort(keys)
        out[name] = keys[order], np.array([r["odds"] for r in rows])[order]
    return out


def score_texts(docs: DataFrame, labels: DataFrame, trainable: Column, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Train on the labelled ``docs`` for which ``trainable`` holds, and score all of them.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic; nothing else is read. Returns doc_id, score
    (0 to 1) and predicted (1 from a score of 0.5). Without labels of both kinds every score is their mean, or 0.
    """
    texts = docs.select("doc_id", "text")
    known = labels.where(trainable & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    order = F.xxhash64(F.lit("training"), F.col("doc_id"))
    sample = known.orderBy(order, "doc_id").limit(max_rows).withColumn("part", F.pmod(order, F.lit(5)).cast("long"))
    # parts 0 to 3 train, by halves; part 4 calibrates
    training = materialize(texts.join(sample.withColumn("part", F.when(F.col("part") < 4, F.col("part") % 2).otherwise(2)), "doc_id"), "labelled-texts")
    starts = learn_starts(training.where("part < 2"))
    keep = {"toxic": "long", "part": "long"}
    halves = [featurise(training.where(F.col("part") == p), starts[s], keep) for p, s in ((0, "1"), (1, "0"), (2, "both"))]
    rows = materialize(halves[0].unionByName(halves[1]).unionByName(halves[2]), "toxicity-features")
    found = {(r["used"], r["toxic"]): r["count"] for r in rows.groupBy((F.col("part") < 2).alias("used"), "toxic").count().collect()}
    scored = featurise(texts, starts["both"], {"doc_id": "long"})
    if not (found.get((True, 0)) and found.get((True, 1))):
        total = sum(found.values())
        score = F.lit(sum(n for (_, toxic), n in found.items() if toxic) / total if total else 0.0)
    else:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        trees = GBTClassifier(labelCol="toxic", maxDepth=3, maxIter=20, stepSize=0.3, seed=7).fit(assembler.transform(rows.where("part < 2")))
        chance = lambda df: trees.transform(assembler.transform(df)).withColumn("chance", vector_to_array("probability")[1])
        scored, score = chance(scored), F.col("chance")
        if found.get((False, 0)) and found.get((False, 1)):
            curve = IsotonicRegression(labelCol="toxic", featuresCol="chance", predictionCol="calibrated").fit(chance(rows.where("part = 2")).select("toxic", "chance"))
            # a small part of the trees' own chance keeps the order of texts on one step of the curve
            scored, score = curve.transform(scored), 0.98 * F.col("calibrated") + 0.02 * F.col("chance")
    return scored.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
