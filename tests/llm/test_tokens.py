"""Token operators against the tokenizers library, on odd texts made up for the tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lessonlens.llm import bpe, packing, token_counts
from lessonlens.llm.common import tokenizer_bytes

ODD = [
    "", " ", "a", "don't  stop'll 's", "x\n\n y \t z  ", "\x1c a\x1c\x1f b", "a<|endoftext|>b <|endoftext|>", "a" * 300,
    "ééé ñ'S 123½Ⅻ 一二", " lead", "trail ", "a  b  c", "😀😀 🇫🇷", "x" * 500 + " " + "ab" * 300, "The the, THE!! thé",
]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def table(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(99, None, None), (1, " ", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_encoding_and_decoding_match_the_library():
    codec, want = bpe.Encoder(tokenizer_bytes("byte_bpe_50k.json")), library("byte_bpe_50k.json")
    for text, ids in zip(ODD, codec.encode(ODD), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == want.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


@pytest.mark.parametrize("chunk", [7, 250_000])
def test_transducer_counts_match_the_library(monkeypatch, chunk):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    want = library("byte_bpe_50k.json")
    counter = token_counts.Counter(tokenizer_bytes("byte_bpe_50k.json"))
    assert counter.count([*ODD, None]) == [len(want.encode(t, add_special_tokens=False).ids) for t in ODD] + [0]


def test_pieces_shared_by_words_are_counted_once(monkeypatch):
    counter, seen = token_counts.Counter(tokenizer_bytes("byte_bpe_50k.json")), []
    count = counter.transducer.count
    monkeypatch.setattr(counter.transducer, "count", lambda piece: seen.append(piece) or count(piece))
    text = "so day, day. day; night, night. night;"
    assert counter.count([text]) == [len(library("byte_bpe_50k.json").encode(text, add_special_tokens=False).ids)]
    assert sorted(seen) == sorted([b"so", b" day", b" night", b",", b".", b";"])


def test_columns_of_ids_and_text(spark):
    content = tokenizer_bytes("byte_bpe_50k.json")
    docs = table(spark)
    ids = docs.select("text", bpe.encoded(spark, docs.text, content).alias("packed"))
    back = ids.select("text", bpe.decoded(spark, ids.packed, content).alias("back")).collect()
    assert all(r.back == (r.text or "") for r in back)


def test_pieces_hold_every_token_once(spark):
    docs, want = table(spark), library("word_bpe_49k.json")
    pieces = packing.pack(docs, tokenizer_bytes("word_bpe_49k.json"), window=16).collect()
    assert len({p.doc_id for p in pieces}) == len(ODD) + 1
    by_doc = {i: b"" for i in range(len(ODD))}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length and p.offset + p.length <= 16
        if p.doc_id in by_doc and p.doc_id != 1:
            by_doc[p.doc_id] += p.ids
    for i, ids in by_doc.items():
        if i != 1:
            assert np.frombuffer(ids, "<u4").tolist() == [*want.encode(ODD[i], add_special_tokens=False).ids, 2]
    filled = {}
    for p in pieces:
        filled[p.sequence_id] = filled.get(p.sequence_id, 0) + p.length
    assert all(filled[k] == 16 for k in range(max(filled)))


def test_empty_tables(spark):
    none = table(spark).limit(0)
    assert packing.pack(none, tokenizer_bytes("word_bpe_49k.json")).count() == 0
    assert bpe.round_trip(none, tokenizer_bytes("byte_bpe_50k.json")).count() == 0
