"""Byte-level BPE: texts to token ids and back, by the ranks of a public vocabulary.

Every text is split into words by the vocabulary's pattern. A task collects the distinct words of many texts and
encodes them together by replaying the merges over all of them: an index leads from each token pair, named by the
rank of its merge, to the places where it stands in any word. The merges are applied in rank order, each to all its
places at once, and only the pairs beside a merged place are looked up again. A word of any length costs time in
proportion to its length, and a word that a task has met before costs nothing.

Words stay where they are read: nothing is shuffled. A null text counts as empty and has no tokens. The vocabulary
must hold all 256 bytes, and each of its tokens must encode to itself, as trained vocabularies do.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from podium.llm.text import Block, blocks

#: Bytes of text whose new words are encoded together, and distinct words that a task remembers before it
#: starts afresh. Both bound memory, not results.
GATHER_BYTES = 8_000_000
MAX_WORDS = 1_000_000

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_BLANK, _APOSTROPHE = 0x20, 0x27


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The whole numbers of every range in a row."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Whether each code point is a letter, a number, white space or anything else."""
    kinds = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for run in regex.findall(pattern, every):
            kinds[np.frombuffer(run.encode("utf-32-le"), np.uint32)] = kind
    return kinds


def split_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word of the block's texts; the words cover all bytes.

    They are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    codes = np.frombuffer(block.data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = np.flatnonzero((block.data & 0xC0) != 0x80)
    kinds = _kinds()[codes]
    first = np.zeros(len(codes) + 1, dtype=bool)
    first[np.searchsorted(places, block.offsets)] = True
    followed = ~first[1:]
    begins = first[:-1].copy()
    begins[1:] |= kinds[1:] != kinds[:-1]
    # the last white space before a visible character stands apart, and a plain blank joins what follows
    before = followed & (kinds == _SPACE) & (np.append(kinds[1:], _SPACE) != _SPACE)
    begins |= before
    begins[1:] &= ~(before & (codes == _BLANK))[:-1]
    # an apostrophe that begins a word takes the letters of a short form with it
    at = np.flatnonzero(begins & followed & (codes == _APOSTROPHE))
    after = np.append(codes, [0, 0])
    one, two = after[at + 1], np.where(first[np.minimum(at + 2, len(codes))], 0, after[at + 2])
    short = np.isin(one, [ord(c) for c in "stmd"]).astype(np.int64)
    for pair in ("re", "ve", "ll"):
        short[(one == ord(pair[0])) & (two == ord(pair[1]))] = 2
    at, short = at[short > 0], short[short > 0]
    begins[at + 1] = False
    rest = at + 1 + short
    begins[rest[rest < len(codes)]] = True
    starts = places[begins]
    return starts, np.append(starts[1:], len(block.data))


class Merges:
    """The tokens of a vocabulary and the merges that build them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # tokens of two bytes, by these bytes: all pairs that stand in a word before the first merge
        self._two = {rank: t[0] << 8 | t[1] for t, rank in ranks.items() if len(t) == 2}
        self._rank_of_two = np.full(1 << 16, -1)
        self._rank_of_two[list(self._two.values())] = list(self._two)
        # a token can come from any two tokens that make up its bytes
        pairs = sorted((ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self._pairs, self._ranks = np.array(pairs, np.int64).reshape(-1, 2).T.copy()

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of tokens; -1 where there is none or a token is negative."""
        if not len(self._pairs):
            return np.full(len(left), -1)
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where((self._pairs[at] == keys) & (left >= 0) & (right >= 0), self._ranks[at], -1)

    def replay(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words given as bytes in a row with their lengths, none of them 0, and each word's number of ids."""
        size = len(data)
        # places are bytes; -1 as a token stands between words, and place ``size`` is behind the last
        tokens = np.append(self.bytes[data], -1)
        following, previous = np.arange(1, size + 2), np.arange(-1, size)
        last = np.cumsum(lengths) - 1
        following[last] = size
        previous[last[:-1] + 1] = size
        previous[0] = size
        twos = data.astype(np.uint16) << 8 | np.append(data[1:], np.uint8(0))
        pending = np.append(self._rank_of_two[twos], -1)
        pending[last] = -1
        order = np.argsort(twos, kind="stable")
        limits = np.searchsorted(twos[order], np.arange((1 << 16) + 1)).tolist()
        later: list[list[int]] = [[] for _ in self.tokens]
        for rank, places in enumerate(later):
            two = self._two.get(rank)
            at = np.array(places, np.int64) if two is None else order[limits[two] : limits[two + 1]]
            if not len(at):
                continue
            at = at[pending[at] == rank]
            if (pending[following[at]] == rank).any():
                # of overlapping places the leftmost merges, then every other one behind it
                at.sort()
                new = np.append(True, following[at[:-1]] != at[1:])
                number = np.arange(len(at))
                at = at[(number - np.maximum.accumulate(np.where(new, number, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = following[at]
            tokens[at], tokens[gone] = rank, -1
            pending[gone] = -1
            following[at] = following[gone]
            previous[following[at]] = at
            before = previous[at]
            touched = np.concatenate([at, before[(before < size) & (tokens[before] != rank)]])
            ranks = self.rank_of(tokens[touched], tokens[following[touched]])
            pending[touched] = ranks
            for place, found in zip(touched[ranks >= 0].tolist(), ranks[ranks >= 0].tolist()):
                later[found].append(place)
        left = tokens[:-1] >= 0
        return tokens[:-1][left].astype(np.int32), np.add.reduceat(left, last - lengths + 1, dtype=np.int64) if size else np.zeros(0, np.int64)


class ByteEncoder:
    """Encodes words by :class:`Merges` and remembers them by their hash."""

    def __init__(self, merges: Merges, max_words: int = MAX_WORDS):
        self.merges, self._max_words = merges, max_words
        self._forget()

    def _forget(self) -> None:
        self._keys, self._slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._starts, self._ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self._keys, keys)
        known = at < len(self._keys)
        known[known] = self._keys[at[known]] == keys[known]
        return at, known

    def _learn(self, parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        keys, lengths, data = (np.concatenate(x) for x in zip(*parts))
        keys, first = np.unique(keys, return_index=True)
        if len(self._keys) + len(keys) > self._max_words:
            self._forget()
        at, known = self._find(keys)
        keys, first, at = keys[~known], first[~known], at[~known]
        if not len(keys):
            return
        places = (np.cumsum(lengths) - lengths)[first]
        ids, sizes = self.merges.replay(data[_ranges(places, lengths[first])], lengths[first])
        slots = len(self._starts) - 1 + np.arange(len(keys))
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(sizes)])
        self._ids = np.concatenate([self._ids, ids])
        self._keys, self._slots = np.insert(self._keys, at, keys), np.insert(self._slots, at, slots)

    def encode(self, batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Each batch, in small blocks, with the ids of its texts."""
        held, parts, size = [], [], 0
        for batch in blocks(batches, column):
            block = Block(batch.column(column))
            starts, ends = split_words(block)
            keys, first, inverse = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
            # every word is handed on, so that forgetting in between loses none
            lengths = (ends - starts)[first]
            parts.append((keys, lengths, block.data[_ranges(starts[first], lengths)]))
            held.append((batch, keys, inverse.astype(np.int32), block.per_row(block.row_of(starts))))
            size += len(block.data)
            if size >= GATHER_BYTES:
                yield from self._release(held, parts)
                held, parts, size = [], [], 0
        if held:
            yield from self._release(held, parts)

    def _release(self, held: list, parts: list) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        self._learn(parts)
        for batch, keys, inverse, words in held:
            slots = self._slots[self._find(keys)[0]][inverse] if len(keys) else np.zeros(0, np.int64)
            lengths = self._starts[slots + 1] - self._starts[slots]
            ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(words)])]
            yield batch, pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(self._ids[_ranges(self._starts[slots], lengths)]))


@lru_cache(maxsize=2)
def load_encoder(path: str) -> ByteEncoder:
    """Encoder for a file with one base64 token and its rank on each line; kept by the worker process."""
    with open(path, "rb") as lines:
        return ByteEncoder(Merges({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}))


def _rank_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_texts(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The ids of every text: doc_id and ids. Other columns are left behind."""
    file = _rank_file(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in load_encoder(file).encode(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, StructType([docs.schema["doc_id"]]).add("ids", ArrayType(IntegerType())))


def decode_ids(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``encoded`` with a further column decoded: the bytes that its ids stand for (none for null ids)."""
    file = _rank_file(rank_file)
    kept = [c for c in encoded.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(load_encoder(file).merges.tokens, pa.large_binary())
        for batch in batches:
            ids = batch.column("ids").fill_null([])
            offsets = np.asarray(ids.offsets)
            data = tokens.take(ids.values[offsets[0] : offsets[-1]])
            _, ends, raw = data.buffers()
            ends = np.frombuffer(ends, np.int64)[: len(data) + 1][offsets - offsets[0]]
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.copy()), raw or pa.py_buffer(b"")])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts.cast(pa.binary())], [*kept, "decoded"])

    return encoded.select(*kept).mapInArrow(run, StructType([encoded.schema[c] for c in kept]).add("decoded", BinaryType()))
