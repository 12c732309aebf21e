"""Pack tokenised documents into training sequences with minimum bin slack.

A document is its token ids followed by an end mark. Only documents longer than a sequence are cut,
into full pieces and a rest. Which lengths share a sequence is planned on the counts of the lengths
alone: for each sequence, a subset-sum search over bitsets finds the fullest combination with the
longest length left, and the combination is taken as often as the counts allow. The plan is bounded by
the sequence length however many documents there are; Spark then ranks the pieces of each length and
looks their places up in the plan.

A null or empty text is packed as its end mark. Every piece has a place and none is dropped.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.encoding import word_bpe
from podium.llm.text import Block, blocks, release_memory
from podium.operators.lookup import materialize

#: Tokens in a training sequence, and the id that ends a document.
SEQUENCE_LENGTH = 2048
END_ID = 0

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def _tokenizer_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def cut_pieces(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE_LENGTH, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut them into pieces of at most ``capacity`` ids.

    ``task`` and ``nth`` number the pieces of one length within the task that made them. With
    ``keep_ids`` the ids themselves are a further column.
    """
    file = _tokenizer_file(tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        encoder = word_bpe(file)
        for batch in blocks(batches):
            ids, sizes = encoder.encode(Block(batch.column("text")))
            ends = np.cumsum(sizes)
            ids = np.insert(ids, ends, END_ID).astype("<u4")
            sizes = sizes + 1
            begins = np.cumsum(sizes) - sizes
            counts = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            at = begins[row] + start
            raw = memoryview(ids.tobytes())
            crc = np.fromiter((zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())), np.int64, len(at))
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(ranked)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()), "start": pa.array(start),
                "length": pa.array(length), "ids_crc32": pa.array(crc), "task": pa.array(np.full(len(row), task, np.int32)), "nth": pa.array(nth),
            }
            if keep_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)).astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)
        # the worker goes on to other tasks, which need the room
        del encoder
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA + (", ids array<int>" if keep_ids else ""))


def fullest_combination(counts: np.ndarray, capacity: int) -> list[tuple[int, int]]:
    """Lengths, with how often each, that fill a sequence best and include the longest length left.

    Bit s of ``reach`` says that some choice among the lengths seen so far sums to s. Lengths go in from
    long to short and the search ends once the sequence can be filled, so that short lengths, which fit
    anywhere, are saved for later.
    """
    first = int(np.flatnonzero(counts)[-1])
    room, mask = capacity - first, (1 << (capacity - first + 1)) - 1
    reach, steps = 1, []
    for length in range(min(first, room), 0, -1):
        left = min(int(counts[length]) - (length == first), room // length)
        take = 1
        while left > 0 and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & mask
            left, take = left - take, take * 2
        if reach >> room & 1:
            break
    target, chosen = reach.bit_length() - 1, {first: 1}
    for length, take, before in reversed(steps):
        if not before >> target & 1:
            chosen[length] = chosen.get(length, 0) + take
            target -= length * take
    return sorted(chosen.items(), reverse=True)


def plan_sequences(counts: np.ndarray, capacity: int = SEQUENCE_LENGTH) -> np.ndarray:
    """Where the pieces of each length go: one row per length and combination.

    Columns: length, rank of the first piece placed by the row, pieces of this length in one sequence,
    first sequence, and offset of the first of these pieces in the sequence.
    """
    counts, used = counts.copy(), np.zeros_like(counts)
    rows, sequence = [], 0
    while counts.any():
        chosen = fullest_combination(counts, capacity)
        times = min(int(counts[length]) // n for length, n in chosen)
        offset = 0
        for length, n in chosen:
            rows.append((length, used[length], n, sequence, offset))
            used[length] += times * n
            counts[length] -= times * n
            offset += length * n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE_LENGTH, keep_ids: bool = False) -> DataFrame:
    """Place every piece of every document in a sequence, gapless from offset 0.

    Returns doc_id, piece, start, length, ids_crc32, (ids,) sequence_id and offset.
    """
    pieces = materialize(cut_pieces(docs, tokenizer_file, capacity, keep_ids), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = materialize(per_task.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-ranks")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in firsts.groupBy("length").agg(F.sum("n")).collect():  # at most one row for each length
        counts[length] = n
    plan = plan_sequences(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = 1 << 44
        keys = plan[:, 0] * shift + plan[:, 1]
        for batch in batches:
            length, rank = (np.asarray(batch.column(c)) for c in ("length", "rank"))
            _, first, n, sequence, offset = plan[np.searchsorted(keys, length * shift + rank, side="right") - 1].T
            turn, within = np.divmod(rank - first, np.maximum(n, 1))
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence + turn), pa.array(offset + within * length)], [*kept, "sequence_id", "offset"])

    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    ranked = pieces.join(firsts.drop("n"), ["length", "task"]).select(*kept, (F.col("first") + F.col("nth")).alias("rank"))
    types = dict(pieces.dtypes)
    return ranked.mapInArrow(place, ", ".join(f"{c} {types[c]}" for c in kept) + ", sequence_id long, offset long")
