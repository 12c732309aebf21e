"""Find stretches of words that repeat with a fixed period, and cut them to their first period.

A run is a stretch of consecutive words, each equal to the one a period before it, that no neighbouring word
extends. It counts if it has at least :data:`LEAST_PERIODS` periods and :data:`LEAST_WORDS` words; its period is
the smallest one. Such loops come from templates, lists without end and text generators that got stuck.

Periods are searched at scales that double. At the scale of ``size`` words, periods from ``size`` up to twice that
are looked for: the text is cut into blocks of ``size`` words, and a long enough run holds a whole block that stands
again one period later. The sum of squared differences between a block and every place of the window behind it is
a convolution of whole numbers, computed by a number-theoretic transform without rounding; where it is zero, the
block occurs again. These distances seed the runs, which are then extended word by word in both directions. Only
blocks whose every word soon stands again are transformed, since no other can repeat.

Words are what stands between white space. Words never cross documents. A null text has no words and no runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.llm.text import SPACES, Block, blocks

#: Least length of a run, in periods and in words.
LEAST_PERIODS, LEAST_WORDS = 3, 24
#: Words in a block at the first scale, which also looks for all shorter periods. It fits LEAST_WORDS.
FIRST_SIZE = 8
#: Numbers transformed at once. It bounds memory, not results.
CHUNK = 1 << 20

#: A prime with roots of unity for every length up to 2**27, and a generator of its units.
PRIME, GENERATOR = 2013265921, 31

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _roots(half: int, inverse: bool) -> np.ndarray:
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(half, np.uint64)
    done = 1
    while done < half:
        powers[done : 2 * done] = powers[:done] * np.uint64(pow(root, done, PRIME)) % np.uint64(PRIME)
        done *= 2
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, whose length is a power of two; the order of the result is mixed."""
    rows, prime = rows.astype(np.uint64), np.uint64(PRIME)
    half = rows.shape[1] // 2
    while half:
        parts = rows.reshape(len(rows), -1, 2, half)
        one, other = parts[:, :, 0], parts[:, :, 1]
        rows = np.stack([(one + other) % prime, (one + prime - other) * _roots(half, False) % prime], axis=2).reshape(len(rows), -1)
        half //= 2
    return rows


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The rows that :func:`transform` turns into ``rows``."""
    prime, half = np.uint64(PRIME), 1
    while half < rows.shape[1]:
        parts = rows.reshape(len(rows), -1, 2, half)
        one, other = parts[:, :, 0], parts[:, :, 1] * _roots(half, True) % prime
        rows = np.stack([(one + other) % prime, (one + prime - other) % prime], axis=2).reshape(len(rows), -1)
        half *= 2
    return rows * np.uint64(pow(rows.shape[1], -1, PRIME)) % prime


def _matches(words: np.ndarray, starts: np.ndarray, size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words at ``starts`` that stand again ``least`` to 2 * size - 1 words later: starts and distances.

    Different words may share a number below ``limit``, so a match is still to be confirmed. Numbers are that small
    for no sum to reach the prime.
    """
    limit = int((PRIME / size) ** 0.5)
    numbers = np.concatenate([words % limit, np.zeros(3 * size, np.int64)])
    squares = np.concatenate([[0], np.cumsum(numbers * numbers)])
    found = []
    for some in np.array_split(starts, -(-len(starts) * 4 * size // CHUNK)):
        window = np.zeros((len(some), 4 * size), np.int64)
        window[:, : 3 * size] = numbers[some[:, None] + np.arange(3 * size)]
        block = np.zeros_like(window)
        block[:, :size] = window[:, :size][:, ::-1]
        products = transform_back(transform(window) * transform(block) % np.uint64(PRIME)).astype(np.int64)
        distance = np.arange(least, 2 * size)
        at = some[:, None] + distance
        differences = (squares[some + size] - squares[some])[:, None] + squares[at + size] - squares[at] - 2 * products[:, distance + size - 1]
        row, column = np.nonzero(differences == 0)
        found.append((some[row], distance[column]))
    return tuple(np.concatenate(x) for x in zip(*found))


def find_runs(words: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """All runs in texts of ``words`` (whole numbers) between ``limits``: rows of first word, end and period, by start."""
    total = len(words)
    runs = np.zeros((0, 3), np.int64)
    longest = int(np.diff(limits).max()) if len(limits) > 1 else 0
    owner = np.repeat(np.arange(len(limits) - 1), np.diff(limits))
    order = np.lexsort((np.arange(total), words, owner))
    gap = np.full(total, total + 1)
    again = (words[order][1:] == words[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    gap[order[:-1][again]] = np.diff(order)[again]
    size = FIRST_SIZE
    while LEAST_PERIODS * size <= longest:
        starts = np.arange(0, total - size + 1, size)
        starts = starts[(np.maximum.reduceat(gap, starts)[: len(starts)] < 2 * size) & (owner[starts] == owner[starts + size - 1])]
        if len(starts):
            at, distance = _matches(words, starts, size, 1 if size == FIRST_SIZE else size)
            inside = at + distance + size <= limits[owner[at] + 1]
            # within a known run, a multiple of its period leads to the same run
            reach, period = np.zeros(total, np.int64), np.ones(total, np.int64)
            for a, b, p in runs[np.argsort(runs[:, 1], kind="stable")]:
                reach[a:b], period[a:b] = b, p
            inside &= (reach[at] < at + distance + size) | (distance % period[at] != 0)
            runs = np.concatenate([runs, _extend(words, limits, owner, at[inside], distance[inside])])
            runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
            runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]
        size *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _extend(words: np.ndarray, limits: np.ndarray, owner: np.ndarray, at: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """The runs through the words ``at``, each equal to the one ``distance`` later, that are long enough."""
    order = np.lexsort((at, distance, owner[at]))
    at, distance = at[order], distance[order]
    first = np.flatnonzero(np.append(True, (np.diff(owner[at]) != 0) | (np.diff(distance) != 0))[: len(at)])
    found = []
    for some, d in zip(np.split(at, first[1:]), distance[first].tolist()):
        a, b = limits[owner[some[0]]], limits[owner[some[0]] + 1]
        unlike = np.concatenate([[a - 1], a + np.flatnonzero(words[a : b - d] != words[a + d : b]), [b - d]])
        place = np.unique(np.searchsorted(unlike, some, side="right"))
        begin, end = unlike[place - 1] + 1, unlike[np.minimum(place, len(unlike) - 1)] + d
        keep = end - begin >= max(LEAST_WORDS, LEAST_PERIODS * d)
        found.append(np.column_stack([begin[keep], end[keep], np.full(int(keep.sum()), d)]))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def _join_words(block: Block, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> pa.Array:
    """For each row of the block its words from ``starts`` to ``ends``, with one blank between two of them."""
    lengths = ends - starts + 1
    # every word takes a blank along, from behind the data, except the last of a row
    stops = np.cumsum(lengths)
    take = np.arange(int(stops[-1]) if len(stops) else 0) + np.repeat(starts - stops + lengths, lengths)
    take[stops - 1] = len(block.data)
    keep = np.ones(len(take), dtype=bool)
    last = np.append(rows[1:] != rows[:-1], True)[: len(rows)]
    keep[stops[last] - 1] = False
    sizes = np.bincount(rows, lengths - last, minlength=block.rows).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = np.append(block.data, np.uint8(0x20))[take[keep]]
    return pa.LargeStringArray.from_buffers(block.rows, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, runs (start, length and period in words, by start and period) and collapsed.

    ``collapsed`` is the text with single blanks between its words, without the words that any run contains after
    its first period. Other columns are left behind.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block = Block(batch.column("text"))
            starts, ends, rows = block.spans(SPACES)
            words = np.unique(block.hashes(starts, ends), return_inverse=True)[1]
            limits = np.concatenate([[0], np.cumsum(block.per_row(rows))])
            found = find_runs(words, limits)
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, found[:, 0] + found[:, 2], 1)
            np.add.at(dropped, found[:, 1], -1)
            kept = np.cumsum(dropped[:-1]) == 0
            owner = np.searchsorted(limits, found[:, 0], side="right") - 1
            fields = [found[:, 0] - limits[owner], found[:, 1] - found[:, 0], found[:, 2]]
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=block.rows))]).astype(np.int32)
            runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, _join_words(block, starts[kept], ends[kept], rows[kept])], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(run, StructType([docs.schema["doc_id"]]).add("runs", StructType.fromDDL(f"runs {RUNS}")[0].dataType).add("collapsed", "string"))


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, the first and then shortest of equals; null without runs."""
    return F.array_min(F.transform(runs, lambda r: F.struct((-r.length / r.period).alias("order"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length"))))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number and hash of its runs, its strongest run, and the hash of its collapsed text."""
    found = collapse_runs(docs).withColumn("best", strongest_run(F.col("runs")))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
