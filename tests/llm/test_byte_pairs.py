"""Tokens joined from parts against those of the whole text, with small parts to make many seams."""

from __future__ import annotations

import os
import random
import struct

import pytest
import tiktoken

from marketlens.llm import byte_pairs, token_counts

WORDS = ["word", "it's", "we'll", "I'", "'re", "ärger", "x", "日本語", "\U0001f600", "123", "٣4", "...", "''s", " ", "\x00", " the", "\n\n"]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def whole(ranks):
    return tiktoken.Encoding("whole", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def odd_text(pick):
    parts = []
    for _ in range(pick.randint(1, 60)):
        run = pick.choice(" \n=-aé") * pick.randint(1, 50)
        parts.append(pick.choice([pick.choice(WORDS), " " + pick.choice(WORDS), run] if pick.random() < 0.3 else WORDS))
    return "".join(parts)


def test_joined_tokens_equal_those_of_the_whole(ranks, whole, monkeypatch):
    monkeypatch.setattr(byte_pairs, "PART", 32)
    monkeypatch.setattr(byte_pairs, "PIECE", 8)
    codec, pick = byte_pairs.Codec(ranks), random.Random(4)
    for _ in range(1_500):
        text = odd_text(pick)
        tokens = codec.encode(text)
        assert tokens == whole.encode_ordinary(text), text
        assert codec.decode(tokens) == text.encode()


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "ab", "a", " ", "=-", "日本é"])
def test_long_pieces(ranks, letters, monkeypatch):
    monkeypatch.setattr(byte_pairs, "PIECE", 8)
    codec, pick = byte_pairs.Codec(ranks), random.Random(6)
    for _ in range(200):
        piece = "".join(pick.choices(letters, k=pick.randint(1, 500))).encode()
        assert codec.encode_piece(piece) == codec._encoding._core_bpe.encode_single_piece(piece)


def test_columns_on_odd_texts(spark, ranks, whole):
    # Two million spaces are more than the tokenizer takes in one call.
    texts = [None, "", "It's here.", "<|endoftext|>", " " * 2_000_000 + "x", "ab1 " * 50_000]
    docs = spark.createDataFrame([(k, t, b"?") for k, t in enumerate(texts)], "id int, text string, tokens binary")
    packed = docs.select("id", byte_pairs.encoded(docs.text, ranks).alias("packed"))
    rows = packed.select("id", "packed", byte_pairs.decoded(packed.packed, ranks).alias("back")).collect()
    for row in rows:
        assert bytes(row.back) == (texts[row.id] or "").encode()
    assert [len(r.packed) for r in sorted(rows)][:2] == [0, 0]
    short = whole.encode_ordinary("It's here.")
    assert {r.id: bytes(r.packed) for r in rows}[2] == struct.pack(f"<{len(short)}I", *short)
    counted = token_counts.section_tokens(docs, ranks, "id").where("id = 4").collect()
    assert [r.tokens for r in counted] == [2_000_000]
