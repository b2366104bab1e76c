"""A quality classifier on document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of
each whole text. Every partition sums its share of the normal equations, the
driver adds the sums and solves the ridge regression, and isotonic regression
turns the fitted values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lessonlens.llm.common import read_corpus, stored

FEATURES = 256
WIDTH = 3.0  # of the kernel, in standard deviations of the statistics
RIDGE = 1e-3
SAMPLE = 50_000  # most documents to train on
THRESHOLD = 0.3  # score from which a document is good
BINS = 400  # of fitted values, for the calibration
PARTS = 16  # partitions that sum the equations of the bounded training sample
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>@^~_=+{}[]\\/"))
MARK = np.isin(np.arange(256), list(b"!?"))


def statistics(text: str | None) -> list[float]:
    """Length, word forms and repetition of one whole text; all zero without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * 10
    n, kinds = len(words), np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = max(1, len(data) - n)
    lines = [x for x in data.split(b"\n") if x.strip()]
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        np.log1p(n),
        np.log(chars / n),
        np.sqrt(kinds[SYMBOL].sum() / chars),
        np.sqrt(kinds[MARK].sum() / chars),
        np.sqrt(kinds[65:91].sum() / chars),
        np.sqrt(kinds[48:58].sum() / chars),
        len(set(words)) / n,
        pairs / max(1, n - 1),
        np.sqrt(1 - len(set(lines)) / len(lines)),
        np.sqrt(sum(map(bytes.__eq__, words, words[1:])) / n),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """The statistics of each of docs (doc_id, text)."""

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "x": [statistics(t) for t in frame["text"]]})

    return docs.select("doc_id", "text").mapInPandas(measure, "doc_id long, x array<double>")


class Model:
    """Fitted weights; an untrained model scores every document 0.5."""

    def __init__(self, seed: int = 7):
        self.centre, self.scale = np.zeros(10), np.ones(10)
        rng = np.random.default_rng(seed)
        self.frequency, self.phase = rng.normal(size=(10, FEATURES)) / WIDTH, rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.levels = np.full(BINS, 0.5)

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.cos((x - self.centre) / self.scale @ self.frequency + self.phase) * np.sqrt(2 / FEATURES)
        return np.hstack([z, np.ones((len(x), 1))])

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.clip((self.features(x) @ self.weights * 0.5 + 0.25) * BINS, 0, BINS - 1).astype(int)

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.levels[self.bins(x)]


def partition_sums(train: DataFrame, of) -> list[np.ndarray]:
    """Sum the arrays that ``of(x, y)`` gives for each batch: in every partition, then over them."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            if len(frame):
                new = of(np.stack(frame["x"]), frame["y"].to_numpy(float))
                total = new if total is None else [a + b for a, b in zip(total, new, strict=True)]
        if total is not None:
            yield pd.DataFrame({"k": range(len(total)), "values": [np.ravel(t) for t in total]})

    sums: dict[int, np.ndarray] = {}
    for row in train.mapInPandas(add, "k int, values array<double>").toLocalIterator():
        sums[row["k"]] = sums.get(row["k"], 0) + np.array(row["values"])
    return [sums[k] for k in sorted(sums)]


def isotonic(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-decreasing rates of neighbouring bins, by pooling those that fall; one prior row of each label overall."""
    blocks: list[list[float]] = []
    for p, n in zip(positives, counts, strict=True):
        blocks.append([p, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            p2, n2, k2 = blocks.pop()
            blocks[-1] = [blocks[-1][0] + p2, blocks[-1][1] + n2, blocks[-1][2] + k2]
    return np.concatenate([np.full(int(k), p / n) for p, n, k in blocks])


def fit(train: DataFrame) -> Model:
    """Fit statistics ``x`` to labels ``y`` (0 or 1)."""
    model = Model()
    sums = partition_sums(train, lambda x, y: [x.sum(0), (x * x).sum(0), np.array([len(x), y.sum()])])
    if not sums:
        return model
    n, ones = sums[2]
    model.centre = sums[0] / n
    model.scale = np.sqrt(np.maximum(sums[1] / n - model.centre**2, 1e-4))

    def equations(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        z = model.features(x)
        return [z.T @ z, z.T @ y]

    gram, right = partition_sums(train, equations)
    size = FEATURES + 1
    model.weights = np.linalg.solve(gram.reshape(size, size) + RIDGE * n * np.eye(size) / FEATURES, right)

    def histogram(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        at = model.bins(x)
        return [np.bincount(at, y, BINS), np.bincount(at, minlength=BINS).astype(float)]

    positives, counts = partition_sums(train, histogram)
    # A trace of the overall rate in every bin, so that empty bins have a rate too.
    model.levels = np.clip(isotonic(positives + 1e-3 * ones / n, counts + 1e-3), 0, 1)
    return model


def held_out() -> Column:
    """A fifth of all ids, which is never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def trained(measured: DataFrame, labels: DataFrame, sample: int) -> Model:
    """A model fitted on at most ``sample`` of the labelled documents that are not held out."""
    train = (
        labels.where(F.col("quality").isNotNull() & ~held_out())
        .select("doc_id", F.col("quality").alias("y"))
        .join(measured, "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample)
        .select("x", "y")
        .repartition(PARTS)
    )
    return fit(stored(train, "quality-training"))


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, threshold: float = THRESHOLD) -> DataFrame:
    """Score docs (doc_id, text) by what labels (doc_id, quality) teach.

    A fifth of all ids (crc32 of the id as text, modulo 5) is held out and never
    trained on. The model is fitted on at most ``sample`` of the other labelled
    documents, drawn by a hash of the id. Returns doc_id, held_out, score (0 to
    1) and predicted (1 from ``threshold`` up); empty and null texts are scored
    as texts without words.
    """
    measured = stored(document_statistics(docs), "document-statistics")
    model = trained(measured, labels, sample)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = model.score(np.stack(frame["x"])) if len(frame) else np.zeros(0)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": values})

    scored = measured.mapInPandas(score, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs that score as good; each is judged by its text, with any doc_id or none."""
    model = trained(document_statistics(docs), labels, SAMPLE)

    @pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts]).reshape(-1, 10)) >= THRESHOLD)

    return docs.where(good("text"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels table."""
    return quality_scores(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))
