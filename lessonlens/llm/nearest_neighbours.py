"""Approximate nearest neighbours by a forest of hash prefixes.

Every tree gives each vector a long string of symbols: which axis of a random
rotation lies nearest to it, for several rotations. The strings of a slice of
the table are kept as one sorted array for each tree. A query finds the longest
prefixes that match its own strings, and all trees give up one symbol at a time
together until enough candidates are found. Candidates are ranked by their true
inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.llm.common import read_corpus, stored

TREES = 40
SYMBOLS = 4
BITS = 15  # of a symbol: an axis and its sign
SLICE = 20_000  # vectors that are searched together
BLOCK = 2_000  # queries
SHARE = 0.2  # of a slice that is compared at least, as the figures for recall need


def hash_strings(vectors: np.ndarray) -> np.ndarray:
    """The packed symbol strings of each vector, one row for each tree."""
    size = vectors.shape[1]
    rng = np.random.default_rng(11)
    out = np.zeros((TREES, len(vectors)), np.int64)
    for tree in range(TREES):
        for _ in range(SYMBOLS):
            turned = vectors @ np.linalg.qr(rng.normal(size=(size, size)))[0]
            axis = np.abs(turned).argmax(1)
            sign = turned[np.arange(len(turned)), axis] > 0
            out[tree] = out[tree] << BITS | (axis * 2 + sign)
    return out


def search(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, largest: float, k: int) -> list[tuple]:
    """The best ``k`` of a slice for each query, as (query, vec_id, score)."""
    # One more axis makes all vectors equally long, so the nearest direction has the largest product.
    rest = np.sqrt(np.maximum(largest**2 - (vectors**2).sum(1), 0))
    strings = hash_strings(np.column_stack([vectors, rest]))
    order = np.argsort(strings, axis=1, kind="stable")
    strings = np.take_along_axis(strings, order, 1)
    wanted = hash_strings(np.column_stack([queries, np.zeros(len(queries))]))
    levels = []
    for cut in range(0, BITS * SYMBOLS, BITS):
        low = wanted >> cut << cut
        levels.append([(np.searchsorted(s, a), np.searchsorted(s, a + (1 << cut))) for s, a in zip(strings, low, strict=True)])
    enough = max(75 * k, int(SHARE * len(ids)))
    rows = []
    for q, (query, me) in enumerate(zip(queries, own.tolist(), strict=True)):
        found = np.zeros(0, np.int64)
        for level in levels:
            found = np.unique(np.concatenate([o[a[q] : b[q]] for o, (a, b) in zip(order, level, strict=True)]))
            if len(found) >= enough:
                break
        if len(found) < min(enough, len(ids)) // 2:  # the roots of the trees hold every vector
            found = np.arange(len(ids))
        found = found[ids[found] != me]
        scores = (vectors[found] * query).sum(1)
        best = np.lexsort((ids[found], -scores))[:k]
        rows.extend(zip([me] * len(best), ids[found[best]].tolist(), scores[best].tolist(), strict=True))
    return rows


def packed(rows: DataFrame, key: str) -> DataFrame:
    """The vectors of each ``key`` packed into one row."""

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(frame["embedding"].to_numpy()).astype("<f8")
        return pd.DataFrame({key: [frame[key].iloc[0]], "ids": [frame["vec_id"].to_numpy("<i8").tobytes()], "vectors": [vectors.tobytes()]})

    return rows.groupBy(key).applyInPandas(pack, f"{key} int, ids binary, vectors binary")


def nearest(rows: DataFrame, chosen, k: int = 20) -> DataFrame:
    """The ``k`` rows (vec_id, embedding) of largest inner product for each chosen row.

    Vectors must have one length. Null and zero vectors and such with null, NaN
    or infinite components take no part; full repeats of a row count once.
    Returns query_id, rank, vec_id and score; ties go to the smaller vec_id.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0
    )
    rows = stored(rows.where(usable & F.col("vec_id").isNotNull()).select("vec_id", "embedding").distinct(), "vectors")
    norm = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    count, largest = rows.agg(F.count("*"), F.sqrt(F.max(norm))).first()
    queries = rows.where(chosen)
    parts, blocks = (1 + n // size for n, size in ((count, SLICE), (queries.count(), BLOCK)))
    spread = F.xxhash64("vec_id", "embedding")
    slices = packed(rows.withColumn("slice", F.pmod(spread, F.lit(parts)).cast("int")), "slice")
    asked = packed(queries.withColumn("block", F.pmod(spread, F.lit(blocks)).cast("int")), "block")
    asked = stored(asked, "query-blocks").select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("slice"), F.col("ids").alias("own"), F.col("vectors").alias("queries")
    )

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for ids, vectors, own, wanted in frame.itertuples(index=False):
                ids, own = np.frombuffer(ids, "<i8"), np.frombuffer(own, "<i8")
                a, b = (np.frombuffer(x, "<f8").reshape(n, -1) for x, n in ((vectors, len(ids)), (wanted, len(own))))
                yield pd.DataFrame(search(ids, a, b, own, largest, k), columns=["query_id", "vec_id", "score"])

    pairs = stored(slices, "vector-slices").join(asked, "slice").select("ids", "vectors", "own", "queries")
    found = pairs.repartition(parts * blocks).mapInPandas(find, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of the embeddings table."""
    return nearest(read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
