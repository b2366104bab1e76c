"""Byte-level BPE encoding and decoding.

Encoding keeps, for every short word, its parts and the merge ranks of adjacent
parts in one row of an array. It scans the ranks for the smallest, deletes that
boundary and refreshes the two neighbouring ranks, until no pair merges. Words
of one length share an array, so a scan serves thousands of words at once.
Long words use a heap of pairs, which merges in the same order.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from lessonlens.llm.common import read_corpus, tokenizer_bytes
from lessonlens.llm.words import WordTable

# The published split pattern of the byte-level vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_MERGE = np.iinfo(np.int32).max
SLICE = 500  # texts whose ids are held at a time
SHORT = 64  # bytes of a word that is merged in an array


def byte_letters() -> dict[str, int]:
    """The printable character by which byte-level vocabularies spell each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class Vocabulary:
    """Ranks, merged ids and token bytes of a byte-level BPE file in JSON."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        ids, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for text, i in ids.items():
            self.token[i] = bytes(letters[c] for c in text)
        for text, i in self.special.items():
            self.token[i] = text.encode()
        self.byte_id = np.zeros(256, np.int64)
        for c, b in letters.items():
            self.byte_id[b] = ids[c]
        pairs = [(ids[a], ids[b], ids[a + b]) for a, b in spec["model"]["merges"]]
        left, right, self.merged = np.array(pairs, np.int64).T
        keys = left << 32 | right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids; NO_MERGE where the pair never merges."""
        want = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, want), len(self.keys) - 1)
        return np.where(self.keys[at] == want, self.order[at], NO_MERGE)

    def merge_short(self, words: Sequence[bytes]) -> list[bytes]:
        """Ids of words of one length, each as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        parts = self.byte_id[np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)]
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        row = np.arange(len(words))
        while len(row):
            width = parts.shape[1]
            at = ranks.argmin(1) if width > 1 else np.zeros(len(row), np.int64)
            best = ranks[np.arange(len(row)), at] if width > 1 else np.full(len(row), NO_MERGE)
            ended = best == NO_MERGE
            packed = parts[ended].astype("<u4").tobytes()
            for k, i in enumerate(row[ended].tolist()):
                out[i] = packed[4 * width * k : 4 * width * (k + 1)]
            row, at, best, parts, ranks = (x[~ended] for x in (row, at, best, parts, ranks))
            if not len(row):
                break
            each, column = np.arange(len(row)), np.arange(width)
            parts[each, at] = self.merged[best]
            parts = parts[column != at[:, None] + 1].reshape(len(row), -1)
            ranks = ranks[column[:-1] != at[:, None]].reshape(len(row), -1)
            for side in (at - 1, at):  # the pairs before and after the merged part
                some = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                s = side[some]
                ranks[some, s] = self.ranks(parts[some, s], parts[some, s + 1])
        return out

    def merge_long(self, word: bytes) -> bytes:
        """As merge_short, for one word of any length."""
        parts = self.byte_id[np.frombuffer(word, np.uint8)].tolist()
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        first = self.ranks(np.array(parts[:-1]), np.array(parts[1:]))
        heap = [(int(r), i, parts[i], parts[i + 1]) for i, r in enumerate(first) if r != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0:
                    r = int(self.ranks(np.array([parts[a]]), np.array([parts[b]]))[0])
                    if r != NO_MERGE:
                        heapq.heappush(heap, (r, a, parts[a], parts[b]))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def merge(self, words: set[str]) -> dict[str, bytes]:
        """Ids of each word."""
        by_length: dict[int, list[tuple[str, bytes]]] = defaultdict(list)
        for w in words:
            by_length[len(b := w.encode())].append((w, b))
        out = {}
        for length, same in by_length.items():
            for k in range(0, len(same), 20_000):
                names, block = zip(*same[k : k + 20_000], strict=True)
                ids = self.merge_short(block) if length <= SHORT else map(self.merge_long, block)
                out.update(zip(names, ids, strict=True))
        return out


class Encoder:
    """Encodes texts, special strings inside them included."""

    def __init__(self, content: bytes):
        self.vocabulary = Vocabulary(content)
        self.split_special = regex.compile("|".join(map(regex.escape, self.vocabulary.special)) or r"(?!)")
        self.table = WordTable(self.learn, b"".join)

    def learn(self, words: list) -> Iterator[bytes]:
        texts = [w[0] if isinstance(w, tuple) else f" {w}" for w in words]
        # A space and letters only are one piece; the pattern finds the others.
        pieces = [(t,) if t[1:].isalpha() and t[0] == " " else PIECES.findall(t) for t in texts]
        ids = self.vocabulary.merge({p for of in pieces for p in of})
        return (ids[of[0]] if len(of) == 1 else b"".join([ids[p] for p in of]) for of in pieces)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        plain = [[t or ""] if not self.split_special.search(t or "") else self.split_special.split(t) for t in texts]
        ids = iter(self.table.fold(s for of in plain for s in of))
        out = []
        for text, of in zip(texts, plain, strict=True):
            found = [self.vocabulary.special[s] for s in self.split_special.findall(text)] if len(of) > 1 else []
            out.append(next(ids) + b"".join(i.to_bytes(4, "little") + next(ids) for i in found))
        return out

    def decode(self, ids: bytes | None) -> str:
        token = self.vocabulary.token
        return b"".join(map(token.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def encoder(tokenizer: bytes) -> Encoder:
    """The encoder of a tokenizer file, built once in each Python worker."""
    return Encoder(tokenizer)


def encoded(spark: SparkSession, text: Column, tokenizer: bytes) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers.

    Whole texts are encoded; null and empty texts give no ids.
    """
    shared = spark.sparkContext.broadcast(tokenizer)

    @pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(encoder(shared.value).encode(part.tolist()), dtype=object)

    return encode(text)


def decoded(spark: SparkSession, ids: Column, tokenizer: bytes) -> Column:
    """The text of packed ids; bytes that are not valid UTF-8 become U+FFFD. Null gives ''."""
    shared = spark.sparkContext.broadcast(tokenizer)

    @pandas_udf("string")
    def decode(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in packed:
            yield pd.Series([encoder(shared.value).decode(x) for x in part], dtype=object)

    return decode(ids)


def round_trip(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """Encode and decode every text of docs (doc_id, text); return digests of both results.

    Ids and text are hashed where they are made, so only digests leave the task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = encoder(shared.value)
        for frame in frames:
            rows = []
            for k in range(0, len(frame), SLICE):
                part = frame.iloc[k : k + SLICE]
                for doc_id, ids in zip(part["doc_id"], codec.encode(part["text"].tolist()), strict=True):
                    text = codec.decode(ids).encode()
                    rows.append((doc_id, len(ids) // 4, sha256(ids).hexdigest(), sha256(text).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInPandas(digests, schema)


def document_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json", tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document; return token counts and digests of ids and text."""
    return round_trip(read_corpus(spark, data_dir, "documents"), tokenizer_bytes(tokenizer, tokenizer_dir))
