"""Token ids of whole texts, encoding each distinct word of a task once.

White space always ends a token in the vocabularies used here, so a text's ids are its words' ids
in a row; where the vocabulary is lower-case, signs such as commas are words of their own too. A task keeps the ids of the words that it has met in flat arrays and only passes new words
to the tokenizer; that makes encoding several times faster than passing whole texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from podium.llm.text import LETTERS, SIGNS, SPACES, Block

#: Distinct words that a task remembers before it starts afresh. It bounds memory, not results.
MAX_WORDS = 2_000_000


class WordEncoder:
    """Encodes blocks of texts with ``encode``, which maps words to all their ids and each word's number of ids."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], uncased: bool = False, max_words: int = MAX_WORDS):
        self._encode, self._uncased, self._max_words = encode, uncased, max_words
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._slots = np.zeros(0, np.int64)
        self._starts, self._ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _learn(self, block: Block, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = block.data.tobytes()
        ids, lengths = self._encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())])
        slots = len(self._starts) - 1 + np.arange(len(keys))
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths)])
        self._ids = np.concatenate([self._ids, ids])
        where = np.searchsorted(self._keys, keys)
        self._keys, self._slots = np.insert(self._keys, where, keys), np.insert(self._slots, where, slots)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block in order, and the number of ids of each row."""
        starts, ends, rows = block.spans(SPACES, (LETTERS, SIGNS) if self._uncased else None)
        keys, first, inverse = np.unique(block.hashes(starts, ends, self._uncased), return_index=True, return_inverse=True)
        if len(self._keys) + len(keys) > self._max_words:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        known = at < len(self._keys)
        known[known] = self._keys[at[known]] == keys[known]
        if not known.all():
            new = first[~known]
            self._learn(block, keys[~known], starts[new], ends[new])
            at = np.searchsorted(self._keys, keys)
        slots = self._slots[at][inverse]
        begin, lengths = self._starts[slots], self._starts[slots + 1] - self._starts[slots]
        total = np.cumsum(lengths)
        take = np.arange(int(total[-1]) if len(total) else 0) + np.repeat(begin - total + lengths, lengths)
        return self._ids[take], block.per_row(rows, lengths)


def word_bpe(path: str) -> WordEncoder:
    """Encoder for a lower-casing ``tokenizers`` file with word ends.

    It loads in a fraction of a second and grows by every new word, so each task makes its own.

    New words are joined into long texts, which encode far faster than many short ones, with a control
    character between them as a word of its own. Words that hold that character are encoded alone.
    """
    tokenizer = Tokenizer.from_file(path)
    mark = "\x01"
    (mark_id,) = tokenizer.encode(mark, add_special_tokens=False).ids

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        odd = {i: tokenizer.encode(w, add_special_tokens=False).ids for i, w in enumerate(words) if mark in w}
        plain = [f"{'' if i in odd else w} {mark}" for i, w in enumerate(words)]
        parts = [" ".join(plain[i : i + 2000]) for i in range(0, len(plain), 2000)]
        coded = np.concatenate([np.array(x.ids, np.int32) for x in tokenizer.encode_batch_fast(parts, add_special_tokens=False)])
        lengths = np.diff(np.flatnonzero(coded == mark_id), prepend=-1) - 1
        ids = coded[coded != mark_id]
        if odd:
            at, sizes = (np.cumsum(lengths) - lengths)[list(odd)], [len(x) for x in odd.values()]
            ids = np.insert(ids, np.repeat(at, sizes), [i for x in odd.values() for i in x])
            lengths[list(odd)] = sizes
        return ids, lengths

    return WordEncoder(encode, uncased=True)


@lru_cache(maxsize=4)
def piece_bpe(path: str) -> tuple[WordEncoder, np.ndarray]:
    """Encoder for a ``sentencepiece`` model, and a flag for each id that stands for a single raw byte."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = model.encode(words, num_threads=1)
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        return np.fromiter((i for word in coded for i in word), np.int32, int(lengths.sum())), lengths

    return WordEncoder(encode), np.array([model.is_byte(i) for i in range(model.vocab_size())])
