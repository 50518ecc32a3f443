"""Byte-level encoding against the reference library, and round trips.  All texts are made up for the tests."""

import hashlib
import os
import random

import pytest
import tiktoken

from wattwise.llm import byte_bpe


def library(name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ranks = byte_bpe.read_ranks(file)
    return file, ranks, tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_ids_equal_the_library(name):
    _, ranks, encoding = library(name)
    encoder, draw = byte_bpe.Encoder(ranks), random.Random(2)
    parts = ["the", "ing", " ", "  ", "\n", "=", "é", "①", "12", ".", "'s", "'ll", "日本語", "😀", "\x85", "\x1c", "ab" * 5]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(3000)]
    texts += ["".join(draw.choices("aabcdeéz", k=draw.randint(0, 300))) for _ in range(500)]  # one long piece each
    # Long texts: one piece, merges that overlap, parts split at blanks, characters of a newer Unicode version.
    texts += ["x" * 300_000, "".join(draw.choices("etaoin", k=20_000)), "a word, " * 200_000, " " * 100_000, "՘Ɤ a"]
    tokens = {rank: token for token, rank in ranks.items()}
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoding.encode_ordinary(text)
        assert byte_bpe.decode(ids, tokens) == text.encode()


def test_forgetting_pieces_changes_nothing(monkeypatch):
    _, ranks, encoding = library("byte_bpe_50k.tiktoken")
    monkeypatch.setattr(byte_bpe, "KEPT", 20)
    monkeypatch.setattr(byte_bpe, "WAITING", 5)
    texts = [f"unlikelyword{k % 7} and{k} so forth{k}" for k in range(200)]
    assert [x.tolist() for x in byte_bpe.Encoder(ranks).encode(texts)] == encoding.encode_ordinary_batch(texts)


def test_odd_rows_and_clashing_columns(spark):
    file, _, encoding = library("byte_bpe_50k.tiktoken")
    rows = [(1, None, 1, "x"), (2, "", 2, "x"), (3, "same", 3, "x"), (3, "same", 3, "x"), (None, "<|endoftext|>", 4, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids int, decoded string")
    coded = byte_bpe.encode_texts(docs, rank_file=file)
    assert coded.schema.simpleString() == "struct<doc_id:int,ids:array<int>>"
    key = lambda row: (row[0] is None, row[0])
    found = sorted((tuple(r) for r in byte_bpe.decode_ids(coded, rank_file=file).collect()), key=key)
    assert found == [(k, encoding.encode_ordinary(text or ""), (text or "").encode()) for k, text, *_ in rows]
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(docs.limit(0), rank_file=file), rank_file=file).count() == 0
    missing = spark.createDataFrame([(1, None)], "doc_id int, ids array<int>")
    assert byte_bpe.decode_ids(missing, rank_file=file).first()["decoded"] == b""


def test_landed_documents(spark, sf001):
    _, _, encoding = library("byte_bpe_multi_50k.tiktoken")
    given = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = byte_bpe.document_encodings(spark, sf001).collect()
    assert len(rows) == len(given)
    for r in rows:
        ids = encoding.encode_ordinary(given[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(given[r["doc_id"]].encode()).hexdigest()
