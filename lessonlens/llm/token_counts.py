"""Token counts by a finite-state form of a byte-level BPE tokenizer.

The tokenizer is compiled into a deterministic transducer over bytes. Each
transition carries the number of tokens it adds to the encoding (negative when
a byte lets earlier tokens merge), so a count needs no token ids. A state holds
what later bytes can still change: for every suffix read that may grow into a
longer token, the token before it and how many tokens lie behind. States and
transitions are built when a text first needs them.

Long texts are cut into chunks of fixed length. A chunk's map from the state
before it to the state after it is known but for the open words at its two
ends, and such maps compose in any grouping, as a prefix scan needs.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lessonlens.llm.bpe import PIECES, Vocabulary
from lessonlens.llm.common import read_corpus, tokenizer_bytes
from lessonlens.llm.words import BOUNDARY, WordTable

CHUNK = 250_000  # characters
STATES = 150_000  # states kept before the table is started anew


@contextmanager
def uncollected() -> Iterator[None]:
    """Pause the search for reference cycles, for work that makes millions of small tuples and no cycles."""
    paused = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if paused:
            gc.enable()


class Transducer:
    """Bytes in, changes of the token count out."""

    def __init__(self, vocabulary: Vocabulary):
        size = len(vocabulary.token)
        self.size = size
        special = set(vocabulary.special.values())
        self.ids = {t: i for i, t in enumerate(vocabulary.token) if t and i not in special}
        self.open = {t[:k] for t in self.ids for k in range(1, len(t))}  # may grow into a token
        left, right = (vocabulary.keys >> 32).tolist(), (vocabulary.keys & 0xFFFFFFFF).tolist()
        ranks = vocabulary.order.tolist()
        self.rank = {a * size + b: r for a, b, r in zip(left, right, ranks, strict=True)}
        made = {int(vocabulary.merged[r]): (a, b, r) for a, b, r in sorted(zip(left, right, ranks, strict=True), key=lambda x: -x[2])}
        never = len(ranks)
        self.last, self.first = {}, {}  # parts at a token's edge, each with the rank that ends it
        for i in self.ids.values():
            for edge, side in ((self.last, 1), (self.first, 0)):
                part, until, parts = i, never, []
                parts.append((part, until))
                while part in made:
                    until, part = made[part][2], made[part][side]
                    parts.append((part, until))
                edge[i] = tuple(parts)
        self.fits: dict[int, bool] = {}
        self.reset()

    def reset(self) -> None:
        start = (b"", ((0, -1, 0),))
        self.states, self.numbers, self.steps = [start], {start: 0}, {}

    def adjacent(self, a: int, b: int) -> bool:
        """Whether the encoding of some text has token ``b`` right after ``a``."""
        if a < 0:
            return True
        key = a * self.size + b
        if key not in self.fits:
            self.fits[key] = not any(
                (r := self.rank.get(x * self.size + y)) is not None and r < x_until and r <= y_until
                for x, x_until in self.last[a]
                for y, y_until in self.first[b]
            )
        return self.fits[key]

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """Build the transition from ``state`` (its number times 256) on ``byte``."""
        suffix, behind = self.states[state >> 8]
        grown = suffix + bytes([byte])
        n = len(grown)
        tails = [grown[n - length - 1 :] for length, _, _ in behind]
        for tail, (_, before, count) in zip(tails, behind, strict=True):
            token = self.ids.get(tail)
            if token is not None and self.adjacent(before, token):
                added = count + 1
                break
        still = [(k + 1, t, c - added) for tail, (k, t, c) in zip(tails, behind, strict=True) if tail in self.open]
        longest = still[0][0] if still else 0  # the suffixes are ordered by length
        new = (grown[n - longest :], (*still, (0, token, 0)))
        number = self.numbers.setdefault(new, len(self.states))
        if number == len(self.states):
            self.states.append(new)
        self.steps[state | byte] = found = (number << 8, added)
        return found

    def count(self, word: bytes) -> int:
        if len(self.states) > STATES:
            self.reset()
        state, total, steps = 0, 0, self.steps
        for byte in word:
            state, added = steps.get(state | byte) or self.step(state, byte)
            total += added
        return total


class Chunk(NamedTuple):
    """A chunk's state map: open text before its first boundary, count between, open text after the last."""

    head: str
    inner: int | None  # None: there is no boundary inside, all text is in head
    tail: str


class Counter:
    """Counts the tokens of whole texts, special strings inside them included."""

    def __init__(self, content: bytes):
        vocabulary = Vocabulary(content)
        self.transducer = Transducer(vocabulary)
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")
        self.table = WordTable(self.learn, sum)

    def learn(self, words: list) -> Iterator[int]:
        texts = [w[0] if isinstance(w, tuple) else f" {w}" for w in words]
        # A space and letters only are one piece; the pattern finds the others.
        pieces = [(t,) if t[1:].isalpha() and t[0] == " " else PIECES.findall(t) for t in texts]
        counts = {p: self.transducer.count(p.encode()) for p in {p for of in pieces for p in of}}
        return (sum(map(counts.__getitem__, of)) for of in pieces)

    def chunk(self, text: str) -> Chunk:
        """The map of one chunk; its words between boundaries are counted here."""
        first = BOUNDARY.search(text)
        if not first:
            return Chunk(text, None, "")
        cut = text.rfind(" ", 0, len(text))
        while not BOUNDARY.match(text, cut):
            cut = text.rfind(" ", 0, cut)
        inner = self.table.fold([text[first.start() : cut]])[0] if cut > first.start() else 0
        return Chunk(text[: first.start()], inner, text[cut:])

    def compose(self, a: Chunk, b: Chunk) -> Chunk:
        """The map of two neighbouring chunks; associative."""
        if b.inner is None:
            joined = self.chunk((a.head if a.inner is None else a.tail) + b.head)
            if a.inner is None:
                return joined
            a, b = Chunk(a.head, a.inner, ""), joined
            return Chunk(a.head, a.inner, b.head) if b.inner is None else self.compose(a, b)
        if a.inner is None:
            joined = self.chunk(a.head + b.head)
            if joined.inner is None:
                return Chunk(joined.head, b.inner, b.tail)
            return Chunk(joined.head, joined.inner + self.table.fold([joined.tail])[0] + b.inner, b.tail)
        return Chunk(a.head, a.inner + self.table.fold([a.tail + b.head])[0] + b.inner, b.tail)

    def count_long(self, text: str) -> int:
        maps = [self.chunk(text[k : k + CHUNK]) for k in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            pairs = [self.compose(*maps[k : k + 2]) if k + 1 < len(maps) else maps[k] for k in range(0, len(maps), 2)]
            maps = pairs
        return sum(self.table.fold([maps[0].head, maps[0].tail])) + (maps[0].inner or 0)

    def count(self, texts: list[str | None]) -> list[int]:
        with uncollected():
            return self.count_all(texts)

    def count_all(self, texts: list[str | None]) -> list[int]:
        parts = [self.special.split(t) if t and self.special.search(t) else [t or ""] for t in texts]
        short = iter(self.table.fold(s for of in parts for s in of if len(s) <= CHUNK))
        return [len(of) - 1 + sum([next(short) if len(s) <= CHUNK else self.count_long(s) for s in of]) for of in parts]


@lru_cache(maxsize=2)
def counter(tokenizer: bytes) -> Counter:
    """The counter of a tokenizer file, built once in each Python worker."""
    return Counter(tokenizer)


def token_count(spark: SparkSession, text: Column, tokenizer: bytes) -> Column:
    """Number of tokens of each whole text; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(tokenizer)

    @pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(counter(shared.value).count(part.tolist()), dtype="int64")

    return count(text)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer: str = "byte_bpe_50k.json",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    content = tokenizer_bytes(tokenizer, tokenizer_dir)
    counts = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), content).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
