import os
import random
from hashlib import sha256

import pytest
import sentencepiece

from paddock.llm.tokens import PieceCodec, default_model, digest_tokens, encode_texts, read_pieces


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(read_pieces(default_model()))


ODD = ["", " ", "   ", "a", "\n", "\n\n  \n x", "  lead", "trail  ", "tab\tand\r\nline", "▁under▁ ▁", "日本語のテキスト 😀 é",
       "<s> </s> <unk> <0x0A>", "a" * 9000, " " * 5000, "=" * 333 + "-" * 77, "\x00\x01 nul", "ſtrange K", "the" * 3000]


def test_ids_and_texts_equal_the_library_on_odd_texts(codec, library):
    for text in ODD:
        ids = library.encode(text)
        assert codec.encode(text) == ids, text[:40]
        assert codec.decode(ids) == library.decode(ids)
        assert codec.round_trip(text) == (",".join(map(str, ids)), library.decode(ids))


def test_ids_equal_the_library_on_random_texts(codec, library):
    rng = random.Random(5)
    pieces = [p.replace("▁", " ") for p, _, kind in codec.pieces if kind == "text"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces)[:rng.randint(1, 9)] for _ in range(rng.randint(1, 14)))
        assert codec.encode(text) == library.encode(text), text
    for _ in range(2000):
        text = "".join(rng.choice("aaabehnrst  e.,0123\n") for _ in range(rng.randint(1, 60)))
        assert codec.encode(text) == library.encode(text), text


def test_documents_equal_the_library(spark, small, library):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = digest_tokens(docs, default_model()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == sha256(library.decode(ids).encode()).hexdigest()


def test_null_repeated_and_empty_rows(spark, library):
    rows = [(None, None, 1), (1, "", 2), (1, "two words", 3), (1, "two words", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    found = sorted((r.doc_id or 0, r.token_ids) for r in encode_texts(docs, default_model()).collect())
    assert found == [(0, []), (1, []), (1, library.encode("two words")), (1, library.encode("two words"))]
    assert encode_texts(docs.limit(0), default_model()).collect() == []
