"""Quality rules from how a public vocabulary splits a text.

Prose splits into tokens of much the same length, seldom falls back to raw bytes and spreads its tokens
evenly. Shouting, symbol litter, tables and encoding damage move one of the three figures. Each language
gets a band for each figure, centred on the median of all its documents of about the same length. The
figures are means over tokens, so a band narrows with the square root of a text's tokens, down to a floor.
Where few documents have about the same length, the nearest lengths join in for the centre, and the floor rises
with their distance. A language with a single text has nothing to compare it with, so only plain rules judge it.
A text outside a band is rejected. Plain rules on length and repetition come first.

A null or empty text has no words and fails the plain rules. Texts of a null language share a band.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.encoding import piece_bpe
from podium.llm.text import SPACES, Block, blocks, byte_set, mix, ngrams
from podium.operators.lookup import join_null_safe, materialize

#: Figures with a band, and the least distance from the centre that any text may have.
BANDS = {"chars_per_token": 0.08, "byte_share": 0.05, "token_entropy": 0.03}
#: Half-width of a band in standard deviations, as estimated from the median distance.
REACH = 4.5
#: Texts that a centre is taken from at least, as far as the language has them.
FEW = 30

_SYMBOLS = byte_set(*[(ord(c), ord(c)) for c in "#*$%&|<>"])
_LINE_END = byte_set((10, 10))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]


def _seen_before(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashes with their rows: which occur again in the row, and which occurred earlier in it."""
    _, first, inverse, counts = np.unique(mix(keys + mix(rows.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True)
    earlier = np.ones(len(keys), dtype=bool)
    earlier[first] = False
    return counts[inverse] > 1, earlier


def _measure(block: Block, model_file: str) -> dict[str, np.ndarray]:
    starts, ends, rows = block.spans(SPACES)
    words = block.per_row(rows)
    letters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    a, b, line_rows = block.spans(_LINE_END)
    has_word = np.searchsorted(starts, b) > np.searchsorted(starts, a)
    a, b, line_rows = a[has_word], b[has_word], line_rows[has_word]
    _, earlier = _seen_before(block.hashes(a, b), line_rows)
    grams, first = ngrams(block.hashes(starts, ends), rows, 5)
    again, _ = _seen_before(grams, rows[first])
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, first[again], 1)
    np.add.at(cover, first[again] + 5, -1)
    encoder, raw_byte = piece_bpe(model_file)
    ids, tokens = encoder.encode(block)
    token_rows = np.repeat(np.arange(block.rows), tokens)
    distinct, n = np.unique(token_rows * len(raw_byte) + ids, return_counts=True)
    total = np.maximum(tokens, 1)
    in_row = distinct // len(raw_byte)
    spread = np.log2(total) - np.bincount(in_row, n * np.log2(n), block.rows) / total
    chars = block.per_row(rows, letters[ends] - letters[starts])
    return {
        "n_words": words, "word_chars": chars, "n_symbols": block.per_row(block.row_of(np.flatnonzero(_SYMBOLS[block.data]))),
        "n_dup_lines": block.per_row(line_rows[earlier]), "n_repeat_words": block.per_row(rows[np.cumsum(cover[:-1]) > 0]), "n_tokens": tokens,
        "chars_per_token": chars / total, "byte_share": np.bincount(token_rows[raw_byte[ids]], minlength=block.rows) / total,
        "token_entropy": spread / np.maximum(np.log2(total), 1),
    }


def measure(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Word, repetition and token figures of each whole text: doc_id, lang, the counts and the three figures.

    ``token_entropy`` is relative to the most that a text of as many tokens can have.
    """
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = _measure(Block(batch.column("text")), file)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang": batch.column("lang"), **{k: pa.array(v) for k, v in found.items()}})

    schema = "doc_id long, lang string, " + ", ".join([f"{c} long" for c in _COUNTS] + [f"{c} double" for c in BANDS])
    return docs.select("doc_id", "lang", "text").mapInArrow(run, schema)


def _centres(figures: DataFrame) -> DataFrame:
    """Medians for each lang and _size, from the nearest sizes that together have :data:`FEW` texts; _away is the farthest."""
    sizes = materialize(figures.groupBy("lang", "_size").agg(F.count(F.lit(1)).alias("n")), "token-sizes")
    near = join_null_safe(sizes.select("lang", "_size"), sizes.select("lang", F.col("_size").alias("_from"), "n"), ["lang"])
    near = near.withColumn("_gap", F.abs(F.col("_size") - F.col("_from")))
    closer = Window.partitionBy("lang", "_size").orderBy("_gap").rangeBetween(Window.unboundedPreceding, -1)
    near = near.withColumn("_closer", F.coalesce(F.sum("n").over(closer), F.lit(0))).where(F.col("_closer") < FEW)
    near = materialize(near.select("lang", F.col("_size").alias("_for"), F.col("_from").alias("_size"), "_gap"), "token-sizes")
    medians = [F.percentile_approx(c, 0.5, 1000).alias(f"_mid_{c}") for c in BANDS]
    taken = join_null_safe(figures, near, ["lang", "_size"])
    return taken.groupBy("lang", F.col("_for").alias("_size")).agg(*medians, F.max("_gap").alias("_away"))


def judge(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Figures of each document with ``base_failed``, ``odd_tokens`` (outside a band) and ``kept``."""
    figures = materialize(measure(docs, model_file), "token-figures").withColumn("_size", F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))))
    judged, root = F.col("n_tokens") > 0, F.sqrt("n_tokens")
    placed = join_null_safe(figures, materialize(_centres(figures.where(judged)), "token-centres"), ["lang", "_size"], "left")
    distance = {c: F.abs(F.col(c) - F.col(f"_mid_{c}")) for c in BANDS}
    spreads = placed.where(judged).groupBy("lang").agg(*[F.percentile_approx(d * root, 0.5, 1000).alias(f"_far_{c}") for c, d in distance.items()])
    placed = join_null_safe(placed, materialize(spreads, "token-spreads"), ["lang"], "left")
    odd = [distance[c] > F.greatest(REACH * 1.4826 * F.col(f"_far_{c}") / root, floor * (1 + 2 * F.col("_away"))) for c, floor in BANDS.items()]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    marked = placed.withColumn("base_failed", failed).withColumn("odd_tokens", F.coalesce(judged & (odd[0] | odd[1] | odd[2]), F.lit(False)))
    return marked.withColumn("kept", ~F.col("base_failed") & ~F.col("odd_tokens")).select(
        "doc_id", *_COUNTS[:5], "base_failed", "kept", "odd_tokens", "lang", "n_tokens", *BANDS)
