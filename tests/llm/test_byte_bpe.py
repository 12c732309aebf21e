"""Byte-level BPE against the public library on made-up texts, and back to the same bytes."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from podium.llm import byte_bpe, queries

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "'s", "'ll", "'r", "e", " ", "  ", "\n", "\t", " ", "\x1c", "aaa", "S", "1", "௰", "é", "é", "你好", "\U0001f469", "!", "''", "ababa", "​", "The"]


@pytest.fixture(scope="module")
def library():
    merges = byte_bpe.load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).merges
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(merges.tokens)}, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    draw = random.Random(3)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 30))) for _ in range(3000)] + [None, "", "a" * 20_000, "ab" * 9_999 + "'", "'", " "]
    docs = spark.createDataFrame([(i, t, "kept back") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()


def test_a_small_memory_gives_the_same_ids(library):
    import pyarrow as pa

    encoder = byte_bpe.ByteEncoder(library_merges(library), max_words=3)
    texts = ["one two three four", "five six one", "one", "two seven"]
    for text in texts:
        ((_, ids),) = encoder.encode(iter([pa.RecordBatch.from_pydict({"text": [text]})]))
        assert ids.to_pylist() == [library.encode_ordinary(text)]


def library_merges(library: tiktoken.Encoding) -> byte_bpe.Merges:
    return byte_bpe.Merges({library.decode_single_token_bytes(i): i for i in range(library.n_vocab)})


def test_overlapping_places_merge_from_the_left():
    merges = byte_bpe.Merges({bytes([b]): b for b in range(256)} | {b"aa": 256, b"aaaa": 257})
    import numpy as np

    ids, sizes = merges.replay(np.frombuffer(b"aaaaaaab" + b"aaa", np.uint8), np.array([8, 3]))
    assert ids.tolist() == [257, 256, 97, 98, 256, 97] and sizes.tolist() == [4, 2]


def test_token_digest_query(spark, scratch_dir):
    spark.createDataFrame([(1, "It's 10 o'clock"), (2, None)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {r["doc_id"]: r for r in queries.token_digests(spark, scratch_dir).collect()}
    assert rows[2]["n_tokens"] == 0 and rows[2]["ids_sha256"] == rows[2]["decoded_sha256"]
    assert rows[1]["n_tokens"] > 4
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert queries.token_digests(spark, f"{scratch_dir}/none").count() == 0
