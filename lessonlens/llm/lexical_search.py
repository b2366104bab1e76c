"""Ranked word search over a corpus: an index of posting blocks, searched by Block-Max MaxScore.

The index is a table. Every task turns its documents into shards, each small enough for one
task to search. A shard numbers its documents by rising length and keeps, for every term,
blocks of compressed postings with the largest frequency in each. A search sends each shard
only the blocks of the terms asked for. There, the largest possible scores of whole lists
decide which lists can bring a document into the best ones by themselves; the other lists
only add to documents found so far, and the bound of a block rejects most of them before the
block is decompressed. The shards' best documents are then merged for each question.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.llm.common import read_corpus, stored

TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")  # letters, digits and every character beyond ASCII
GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
SECTION = 4_000_000  # bytes of a long text that are held as terms at a time
POSTINGS = 2_000_000  # a shard is closed once it holds as many
BLOCK = 128  # postings in a block
WINDOW = 2048  # documents scored at a time
QUESTIONS = 1000  # about as many questions are searched together

INDEX = "shard long, term string, first int, last int, postings int, top int, data binary, words long"


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text; only A-Z are lower-cased."""
    counts: Counter = Counter()
    start, text = 0, text.lower()
    while start < len(text):
        gap = GAP.search(text, start + SECTION)
        end = gap.start() if gap else len(text)
        counts.update(TERM.findall(text, start, end))
        start = end
    return counts


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in groups of seven bits, low ones first, and the offset of each number."""
    sizes = np.ones(len(values), np.int64)
    for bits in (7, 14, 21, 28):
        sizes += values >= 1 << bits
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(offsets[-1], np.uint8)
    for i in range(int(sizes.max(initial=0))):
        more = sizes > i
        out[offsets[:-1][more] + i] = (values[more] >> 7 * i) & 127 | (sizes[more] > i + 1) * 128
    return out, offsets


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that :func:`packed` wrote."""
    raw = np.frombuffer(data, np.uint8).astype(np.int64)
    ends = np.flatnonzero(raw < 128)
    if len(ends) == len(raw):
        return raw
    starts = np.concatenate([[0], ends[:-1] + 1])
    place = np.arange(len(raw)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((raw & 127) << 7 * place, starts)


class Shard:
    """Documents of one task on their way into the index."""

    def __init__(self, number: int):
        self.number = number
        self.ids: list[int | None] = []
        self.lengths: list[int] = []
        self.vocabulary: dict[bytes, int] = {}
        self.terms: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int | None, counts: Counter) -> None:
        number = self.vocabulary.setdefault
        self.terms.append(np.array([number(t, len(self.vocabulary)) for t in counts], np.int64))
        self.counts.append(np.fromiter(counts.values(), np.int64, len(counts)))
        self.ids.append(doc_id)
        self.lengths.append(int(self.counts[-1].sum()))
        self.size += len(counts)

    def rows(self) -> pa.RecordBatch:
        """One row for each block of postings, and a last one, without a term, for the documents."""
        lengths = np.array(self.lengths)
        order = np.argsort(lengths, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        key = np.concatenate(self.terms) * len(order) + np.repeat(place, [len(t) for t in self.terms])
        by_key = np.argsort(key)
        term, doc = np.divmod(key[by_key], len(order))
        count = np.concatenate(self.counts)[by_key]
        first_of_term = np.flatnonzero(np.diff(term, prepend=-1))
        within = np.arange(len(term)) - first_of_term[term]
        starts = np.flatnonzero(within % BLOCK == 0)
        sizes = np.diff(starts, append=len(term))
        gaps = np.diff(doc, prepend=0)
        gaps[starts] = 0
        data, offsets = packed(np.column_stack([gaps, count]).ravel())
        cuts = np.append(offsets[2 * starts], len(data)).astype(np.int32)
        blocks = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        names = pa.array([t.decode() for t in self.vocabulary], pa.string()).take(pa.array(term[starts]))
        ids = pa.array([self.ids[i] for i in order], pa.int64())
        known = np.array(ids.is_valid()).astype(np.uint8)
        docs = b"".join(a.tobytes() for a in (np.array(ids.fill_null(0)), lengths[order], known))
        whole = [None, 0, len(order) - 1, len(order), 0, docs, int(lengths.sum())]
        columns = [names, doc[starts], doc[starts + sizes - 1], sizes, np.maximum.reduceat(count, starts), blocks, np.zeros(len(starts))]
        types = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.int64()]
        arrays = [
            pa.concat_arrays([c if isinstance(c, pa.Array) else pa.array(c.astype(t.to_pandas_dtype())), pa.array([last], t)])
            for c, last, t in zip(columns, whole, types, strict=True)
        ]
        shard = pa.array(np.full(len(starts) + 1, self.number))
        return pa.RecordBatch.from_arrays([shard, *arrays], [c.split()[0] for c in INDEX.split(", ")])


def build_index(docs: DataFrame) -> DataFrame:
    """The index of docs (doc_id, text), stored; documents without a term are left out.

    Repeated rows and repeated or missing ids are documents of their own.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for doc_id, text, part in zip(*batch.columns):
                if not (counts := term_counts(text.as_py() or b"")):
                    continue
                if shard is None:
                    shard = Shard(part.as_py() << 32)
                shard.add(doc_id.as_py(), counts)
                if shard.size >= POSTINGS:
                    yield shard.rows()
                    shard = Shard(shard.number + 1)
        if shard and shard.ids:
            yield shard.rows()

    rows = docs.select("doc_id", F.col("text").cast("binary"), F.spark_partition_id().cast("long").alias("part"))
    return stored(rows.mapInArrow(build, INDEX), "word-index")


class Postings:
    """One term's list in a shard; blocks are decompressed when first needed."""

    def __init__(self, blocks: dict[str, np.ndarray], weight: int, length_factor: np.ndarray):
        order = np.argsort(blocks["first"])
        self.first, self.last = blocks["first"][order], blocks["last"][order]
        self.data = [blocks["data"][i] for i in order]
        self.weight, self.length_factor = weight, length_factor
        # No document of a block is shorter than its first.
        self.bound = self.points(blocks["top"][order].astype(np.int64), self.first)
        self.top = int(self.bound.max())
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def points(self, count: np.ndarray, doc: np.ndarray) -> np.ndarray:
        return self.weight * (1_000_000_000 * count // (1000 * count + 8 * self.length_factor[doc]))

    def read(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what the term adds to their scores."""
        if block not in self.known:
            gaps, counts = unpacked(self.data[block]).reshape(-1, 2).T
            docs = self.first[block] + np.cumsum(gaps)
            self.known[block] = docs, self.points(counts, docs)
        return self.known[block]

    def add(self, blocks: np.ndarray, total: np.ndarray, start: int) -> None:
        """Add the points of some blocks to the scores of the documents from ``start`` on."""
        for block in blocks:
            docs, points = self.read(int(block))
            a, b = np.searchsorted(docs, (start, start + len(total)))
            total[docs[a:b] - start] += points[a:b]


def best_documents(lists: list[Postings], ids: np.ndarray, known: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest-scoring documents of a shard (ties: smaller id, missing ids last) and their scores."""
    lists = sorted(lists, key=lambda p: p.top)
    reach = np.cumsum([p.top for p in lists])  # most that a document can get from a list and all weaker ones
    found, scores, floor = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    for start in range(0, len(ids), WINDOW):
        total = np.zeros(min(WINDOW, len(ids) - start), np.int64)
        weak = int(np.searchsorted(reach, floor))  # these lists together stay below the floor
        if weak == len(lists):
            break
        for p in lists[weak:]:
            p.add(np.arange(np.searchsorted(p.last, start), np.searchsorted(p.first, start + len(total))), total, start)
        at = np.flatnonzero(total)
        for i in range(weak - 1, -1, -1):
            at = at[total[at] + reach[i] >= floor]
            if not len(at):
                break
            p = lists[i]
            block = np.searchsorted(p.last, at + start)
            held = block < len(p.last)
            held[held] = p.first[block[held]] <= at[held] + start
            bound = np.zeros(len(at), np.int64)
            bound[held] = p.bound[block[held]]
            open_ = total[at] + bound + (reach[i - 1] if i else 0) >= floor
            at, block = at[open_], block[open_ & held]
            p.add(np.unique(block), total, start)
        at = at[total[at] >= floor]
        found, scores = np.append(found, at + start), np.append(scores, total[at])
        order = np.lexsort((ids[found], ~known[found], -scores))[:k]
        found, scores = found[order], scores[order]
        if len(found) == k:
            floor = int(scores[-1])
    return found, scores


def search(index: DataFrame, questions: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents of the index for each question (item_id, text).

    A term's weight is floor(1000 ln((2N + 2) / (2df + 1))), and a document of n terms gets
    weight * (10⁹ tf div (1000 tf + 8 m)) for it, with m = 10 + (90 n N div L), where N
    documents hold L terms in all. Returns item_id, rank, doc_id and score, best first and
    equal scores by rising doc_id; documents that score 0 and questions without a known term
    give no rows. Repeated questions are answered one by one.
    """
    spark = index.sparkSession
    asked = stored(_terms(questions).withColumn("row", F.monotonically_increasing_id()), "questions")
    parts = max(1, -(-asked.count() // QUESTIONS))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int"))
    shards = index.where("term is null")
    n, words = shards.agg(F.coalesce(F.sum("postings"), F.lit(0)), F.sum("words")).first()
    blocks = index.where("term is not null")
    wanted = asked.select("part", F.explode("terms").alias("term")).distinct()
    held = blocks.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("postings").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * F.lit(n) + 2) / (2 * F.col("df") + 1))).alias("weight")
    # Stored, so that Spark knows its size and may split the blocks of a frequent term.
    weights = stored(wanted.join(held.select("term", weight).where("weight > 0"), "term"), "question-terms")
    lists = blocks.join(weights, "term").select("part", "shard", "term", "weight", "first", "last", "top", "data")
    together = asked.groupBy("part").agg(F.collect_list(F.struct("row", "terms")).alias("questions"))
    sent = (
        shards.select("shard", F.col("data").alias("docs"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
        .join(together, "part")
        .select("part", F.col("shard").alias("home"), "docs", "questions")
    )

    def find(lists: pa.Table, sent: pa.Table) -> pa.Table:
        out: dict[str, list] = {"row": [], "doc_id": [], "score": []}
        if len(lists) and len(sent):
            data = sent["docs"][0].as_py()
            size = len(data) // 17
            ids, lengths = np.frombuffer(data, np.int64, 2 * size).reshape(2, size)
            known = np.frombuffer(data, np.uint8, size, 16 * size).astype(bool)
            factor = 10 + 90 * lengths * n // words
            by_term = _postings(lists, factor)
            for question in sent["questions"][0].as_py():
                own = [by_term[t] for t in question["terms"] if t in by_term]
                if own:
                    docs, scores = best_documents(own, ids, known, k)
                    out["row"] += [question["row"]] * len(docs)
                    out["doc_id"] += [int(ids[d]) if known[d] else None for d in docs]
                    out["score"] += scores.tolist()
        return pa.table({c: pa.array(v, pa.int64()) for c, v in out.items()})

    found = lists.groupBy("part", "shard").cogroup(sent.groupBy("part", "home")).applyInArrow(find, "row long, doc_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked.select("row", "item_id"), "row").select("item_id", "rank", "doc_id", "score")


def _terms(questions: DataFrame) -> DataFrame:
    """item_id and the distinct terms of each question."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [[t.decode() for t in term_counts(text.as_py() or b"")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.string()))], ["item_id", "terms"])

    return questions.select("item_id", F.col("text").cast("binary")).mapInArrow(split, "item_id long, terms array<string>")


def _postings(lists: pa.Table, factor: np.ndarray) -> dict[str, Postings]:
    lists = lists.sort_by("term").combine_chunks()
    terms, weights = lists["term"].to_pylist(), lists["weight"].to_pylist()
    columns = {c: lists[c].to_numpy() for c in ("first", "last", "top")}
    columns["data"] = np.array(lists["data"].to_pylist() + [None], object)[:-1]
    cuts = [i for i in range(len(terms)) if not i or terms[i] != terms[i - 1]] + [len(terms)]
    return {
        terms[a]: Postings({c: v[a:b] for c, v in columns.items()}, weights[a], factor)
        for a, b in zip(cuts, cuts[1:], strict=False)
    }


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest in wording to each benchmark item."""
    return search(build_index(read_corpus(spark, data_dir, "documents")), read_corpus(spark, data_dir, "benchmark"))
