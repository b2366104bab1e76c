"""Remove byte strings that occur more than once in the corpus, by suffix arrays.

Suffixes of the whole corpus are sorted in parts that never separate two equal
strings of the wanted length. In every such string the smallest hash of a short
gram is its anchor, so equal strings have equal anchors at equal offsets. The
starts of one anchor are cut into blocks, and a block's part holds all blocks
with the same bytes common to its strings. Blocks without a partner are left
out, equal blocks are counted and sorted once.
"""

from __future__ import annotations

import re
from base64 import b64encode
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lessonlens.llm.common import discard, read_corpus, stored
from lessonlens.llm.shingles import BASE, INVERSE, LETTER, mixed, powers, word_hashes
from lessonlens.llm.suffix_sort import repeated

GRAM = 16  # bytes of an anchor
WIDTH = 100  # most starts in a block, counted from the anchor
SORTED = 400_000  # bytes sorted together, unless one part is larger
CODE = 8  # characters that stand for a word where passages are counted in words
WORD = re.compile(rb"[^\x09-\x0d ]+")
CROWDED = 5_000  # different blocks in a part, beyond which its strings are counted one by one


def blocks_of(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Blocks of starts of one text: first start, number, hash of the common bytes, hash of all bytes."""
    values = np.frombuffer(data, np.uint8)
    n = len(values)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTER[values] * powers(BASE, n))])
    shift = powers(INVERSE, n + 1)

    def hashed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mixed((sums[b] - sums[a]) * shift[a], 11)

    at = np.arange(n - GRAM + 1)
    grams = (hashed(at, at + GRAM) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    span = length - GRAM + 1  # grams in a string; the smallest, leftmost one is its anchor
    padded = np.append(grams, np.full(-len(grams) % span, 2**64 - 1, np.uint64)).reshape(-1, span)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()[span - 1 : len(grams)]
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()[: len(grams) - span + 1]
    anchor = (np.minimum(ahead, behind) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    width = min(WIDTH, length // 4)
    part = (anchor - np.arange(len(anchor))) // width
    new = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(part) != 0)) + 1
    first = np.append(0, new)
    count = np.diff(np.append(first, len(anchor)))
    anchor, part = anchor[first], part[first]
    # Bytes that all strings of this part of the anchor's starts have in common.
    start = anchor - part * width
    core = mixed(hashed(start, start - width + 1 + length) + part.astype(np.uint64), 12)
    whole = mixed(hashed(first, first + count - 1 + length) + (anchor - first).astype(np.uint64), 13)
    return first, count, core.view(np.int64), whole.view(np.int64)


def text_blocks(texts: DataFrame, length: int) -> DataFrame:
    """The blocks of every text (doc_id, print, text) of at least ``length`` bytes."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out, size = [], 0
            for doc_id, mark, text in frame.itertuples(index=False):
                first, count, core, whole = blocks_of(text.encode(), length)
                out.append(pd.DataFrame({"doc_id": doc_id, "print": mark, "first": first, "n": count, "core": core, "whole": whole}))
                size += len(first)
                if size > 100_000:
                    yield pd.concat(out)
                    out, size = [], 0
            if out:
                yield pd.concat(out)

    return texts.where(F.octet_length("text") >= length).select("doc_id", "print", "text").mapInPandas(
        cut, "doc_id long, print long, first int, n int, core long, whole long"
    )


def block_bytes(texts: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """The bytes of chosen blocks, read from one text that holds each."""
    lists = chosen.groupBy("at.doc_id", "at.print").agg(
        F.collect_list(F.struct("at.first", "at.n", "core", "whole", "copies")).alias("blocks")
    )

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows, size = [], 0
            for text, blocks in frame.itertuples(index=False):
                data = text.encode()
                for b in blocks:
                    piece = data[b["first"] : b["first"] + b["n"] - 1 + length]
                    rows.append((b["core"], b["whole"], b["n"], b["copies"], piece))
                    size += len(piece)
                if size > 8_000_000:
                    yield pd.DataFrame(rows, columns=["core", "whole", "n", "copies", "piece"])
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=["core", "whole", "n", "copies", "piece"])

    return texts.dropDuplicates(["doc_id", "print"]).join(lists, ["doc_id", "print"]).select("text", "blocks").mapInPandas(
        read, "core long, whole long, n int, copies long, piece binary"
    )


def sorted_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Runs of repeated starts (low, high) in every block, from a suffix array of each part."""

    def runs(held: list[tuple]) -> pd.DataFrame:
        core, whole, n, copies, strings = map(list, zip(*held, strict=True))
        rows = []
        for c, w, marks in zip(core, whole, repeated(strings, n, copies, length), strict=True):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.view(np.int8), [0]]))).tolist()
            rows.extend((c, w, a, b) for a, b in zip(edges[::2], edges[1::2], strict=True))
        return pd.DataFrame(rows, columns=["core", "whole", "low", "high"])

    def sort(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            for row in frame.itertuples(index=False, name=None):
                if size > SORTED and row[0] != held[-1][0]:
                    yield runs(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield runs(held)

    arranged = pieces.repartition("core").sortWithinPartitions("core")
    return arranged.mapInPandas(sort, "core long, whole long, low int, high int")


def counted_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """As sorted_repeats, for parts too large for one task: every string is counted by its hash."""
    start = F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("low")
    string = F.col("piece").substr(F.col("low") + 1, F.lit(length))
    strings = pieces.select("core", "whole", "copies", "piece", start).select(
        "core", "whole", "low", "copies", F.xxhash64(string).alias("a"), F.xxhash64(F.lit(1), string).alias("b")
    )
    often = strings.groupBy("core", "a", "b").agg(F.sum("copies").alias("total")).where("total > 1")
    return strings.join(often, ["core", "a", "b"], "left_semi").select("core", "whole", "low", (F.col("low") + 1).alias("high"))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Repeated starts of each text (doc_id, print, text) as a list of runs (low, high)."""
    blocks = stored(text_blocks(texts, length), "text-blocks")
    # Stored first, so that Spark may split the blocks of a very frequent part in the join.
    shared = stored(blocks.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "shared-parts")
    blocks = stored(blocks.join(shared, "core", "left_semi"), "shared-blocks", replaces=blocks)
    discard(shared)
    one = F.min(F.struct("doc_id", "print", "first", "n")).alias("at")
    different = blocks.groupBy("core", "whole").agg(F.count("*").alias("copies"), one)
    pieces = stored(block_bytes(texts, different, length), "block-bytes")
    crowded = pieces.groupBy("core").agg(F.count("*").alias("different")).where(F.col("different") > CROWDED).select("core")
    runs = sorted_repeats(pieces.join(crowded, "core", "left_anti"), length).union(
        counted_repeats(pieces.join(crowded, "core", "left_semi"), length)
    )
    spans = blocks.join(stored(runs, "repeated-starts", replaces=pieces), ["core", "whole"]).select(
        "doc_id", "print", F.struct((F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high")).alias("run")
    )
    return spans.groupBy("doc_id", "print").agg(F.collect_set("run").alias("runs"))


def removed_ranges(runs, length: int) -> list[tuple[int, int]]:
    """Byte ranges covered by the strings that start in ``runs``, merged where they touch."""
    out: list[list[int]] = []
    for low, high in sorted((r["low"], r["high"]) for r in runs if r is not None):
        if out and low <= out[-1][1]:
            out[-1][1] = max(out[-1][1], high - 1 + length)
        else:
            out.append([low, high - 1 + length])
    return [tuple(x) for x in out]


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove from each of docs (doc_id, text) all bytes in repeated strings of ``length`` bytes.

    A string is repeated if it starts anywhere else in the corpus, in the same
    text too. Returns doc_id, n_bytes, n_removed, n_spans, and the bytes kept
    (``kept``, binary). Null texts count as empty; repeated rows are texts of
    their own, so they lose what they share. Rows
    without a doc_id are returned whole and do not count for others.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", F.xxhash64("text").alias("print"), "text")
    spans = repeated_spans(texts.where("doc_id IS NOT NULL"), length)

    def keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, runs in frame.itertuples(index=False):
                data, ranges = text.encode(), removed_ranges(runs if runs is not None else [], length)
                cuts = [0, *(x for r in ranges for x in r), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))
                rows.append((doc_id, len(data), len(data) - len(kept), len(ranges), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, ["doc_id", "print"], "left").select("doc_id", "text", "runs").mapInPandas(
        keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def word_codes(texts: DataFrame) -> DataFrame:
    """Texts (doc_id, print, text) with ``CODE`` characters, 48 bits of a hash, for each word."""

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hashes = (word_hashes(np.frombuffer(text.encode(), np.uint8))[1] for text in frame["text"])
            yield frame.assign(text=[b64encode(h.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()).decode() for h in hashes])

    return texts.mapInPandas(code, "doc_id long, print long, text string")


def without_passages(docs: DataFrame, words: int = 51) -> DataFrame:
    """Cut passages of at least ``words`` words that occur more than once out of docs (text, n_chars, others).

    Words count as in the text, whatever blanks part them. Shorter repeats
    stay, however many bytes they have. Texts are told apart by their content,
    so every row is returned once, with any doc_id or none.
    """
    text = F.coalesce("text", F.lit(""))
    marks = {"mark_a": F.xxhash64(text), "mark_b": F.xxhash64(F.lit(1), text)}
    texts = docs.select(marks["mark_a"].alias("doc_id"), marks["mark_b"].alias("print"), text.alias("text"))
    spans = repeated_spans(word_codes(texts), words * CODE).select(F.col("doc_id").alias("mark_a"), F.col("print").alias("mark_b"), "runs")

    @pandas_udf("string")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, runs, strict=True):
            # Only starts at the first character of a word's code are starts of words.
            starts = [{k: -(-r[k] // CODE) for k in ("low", "high")} for r in (found if found is not None else [])]
            ranges = removed_ranges([r for r in starts if r["low"] < r["high"]], words)
            if ranges:
                data = text.encode()
                at = [m.span() for m in WORD.finditer(data)]
                cuts = [0, *(x for a, b in ranges for x in (at[a][0], at[b - 1][1])), len(data)]
                text = b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)).decode()
            out.append(text)
        return pd.Series(out, dtype=object)

    left = docs.withColumns(marks).join(spans, ["mark_a", "mark_b"], "left").withColumn("text", cut("text", "runs"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere.

    ``text`` holds the bytes kept; characters that a cut went through are replaced there.
    """
    found = without_repeats(read_corpus(spark, data_dir, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)
