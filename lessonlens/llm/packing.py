"""Pack tokenized documents into training sequences by concatenation and cutting.

All documents form one long line of tokens, cut into windows of a fixed length.
The first pass tokenizes the documents and keeps, with each, its offset inside
its partition. Prefix sums over the partitions' totals (one number each) turn
these into offsets on the whole line, and the second pass cuts every document
where windows end. No row is shuffled, and only the last sequence is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lessonlens.llm.common import read_corpus, stored, tokenizer_bytes
from lessonlens.llm.words import WordTable

WINDOW = 4096
SLICE = 1_000  # texts whose ids are held at a time
MARK = "\x01"
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


def spaced_words(text: str) -> list[str]:
    """Cut at every space and line end, which this kind of tokenizer drops."""
    return text.replace("\n", " ").split(" ")


class WordEncoder:
    """Token ids of whole texts, each distinct word tokenized once."""

    def __init__(self, content: bytes):
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.stems = WordTable(self.tokenize, b"".join)
        self.table = WordTable(self.learn, b"".join, spaced_words)

    def learn(self, words: list) -> Iterator[bytes]:
        """Ids of words by their stems and the punctuation after them.

        The tokenizer lower-cases and then parts letters from signs, so ``The,``
        and ``the`` share the ids of ``the``. Some letters become a letter and a
        sign in lower case; words that end in one are kept whole.
        """
        parts = []
        for w in words:
            text = w[0] if isinstance(w, tuple) else w
            stem = text.rstrip(punctuation)
            low = stem.lower()
            if low.isalpha():
                parts.append((low if stem.isascii() else stem, text[len(stem) :]))
            else:
                parts.append((text, ""))
        self.stems.add({x for pair in parts for x in pair})
        ids = self.stems.known
        return (ids[stem] + ids[signs] for stem, signs in parts)

    def tokenize(self, texts: list[str]) -> Iterator[bytes]:
        """Tokenize many words in one call, parted by a sign of one token that none of them holds."""
        for k in range(0, len(texts), 5000):
            block = texts[k : k + 5000]
            joined = f" {MARK} ".join(block)
            if len(self.mark) != 1 or joined.count(MARK) >= len(block):
                for text in block:
                    yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
                continue
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            packed, marks = ids.tobytes(), 4 * np.flatnonzero(ids == self.mark[0])
            yield from (packed[a:b] for a, b in zip([0, *(marks + 4).tolist()], [*marks.tolist(), len(packed)], strict=True))


@lru_cache(maxsize=2)
def encoder(tokenizer: bytes) -> WordEncoder:
    """The encoder of a tokenizer file, built once in each Python worker."""
    return WordEncoder(tokenizer)


def token_line(docs: DataFrame, tokenizer: bytes, end_id: int) -> DataFrame:
    """Each document's ids, with its partition and its offset in that partition.

    ``end_id`` closes every document, so a null or empty text has one token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(4, "little")

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, at = TaskContext.get().partitionId(), 0
        for frame in (f.iloc[k : k + SLICE] for f in frames for k in range(0, len(f), SLICE)):
            ids = [x + end for x in encoder(shared.value).table.fold(frame["text"])]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            yield pd.DataFrame(
                {"part": part, "at": at + sizes.cumsum() - sizes, "n": sizes, "doc_id": frame["doc_id"].to_numpy(), "ids": ids}
            )
            at += int(sizes.sum())

    return docs.select("doc_id", "text").mapInPandas(encode, "part long, at long, n long, doc_id long, ids binary")


def pack(docs: DataFrame, tokenizer: bytes, end_id: int = 2, window: int = WINDOW) -> DataFrame:
    """Cut the documents (doc_id, text) into pieces that fill windows of ``window`` tokens.

    Returns one row for each piece: its document, where it starts there, its
    length and ids, and its sequence and offset. Every token lies in exactly
    one piece; rows with a repeated doc_id are packed each on their own.
    """
    line = stored(token_line(docs, tokenizer, end_id), "token-line")
    totals = line.groupBy("part").agg(F.sum("n").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task of the first pass.
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, first, ids in zip(frame["doc_id"], frame["base"] + frame["at"], frame["ids"], strict=True):
                n, start = len(ids) // 4, 0
                while start < n:
                    sequence, offset = divmod(first + start, window)
                    length = min(n - start, window - offset)
                    piece = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, length, zlib.crc32(piece), n, sequence, offset, piece))
                    start += length
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    return line.join(F.broadcast(bases), "part").select("doc_id", "base", "at", "ids").mapInPandas(cut, PIECES)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json", tokenizer_dir: str | None = None
) -> DataFrame:
    """The pieces of all documents, with a checksum in place of their ids."""
    return pack(read_corpus(spark, data_dir, "documents"), tokenizer_bytes(tokenizer, tokenizer_dir)).drop("ids")
