"""Cut a long ordered list of records into files of limited size.

Each file takes the next records while they fit, so where a file ends depends
on all files before it. To find the cuts in parallel, every chunk of the list
first states what becomes of it for each amount of room that the file open at
its start may have left. A walk over these short statements gives each chunk
its true start, and then all chunks are cut at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_files(ends: np.ndarray, room: int) -> np.ndarray:
    """For each record, the record that opens the next file if this one opens a file."""
    begins = np.concatenate([[0], ends[:-1]])
    return np.maximum(np.searchsorted(ends, begins + room, side="right"), np.arange(len(ends)) + 1)


def outcomes(chunk: int, sizes: np.ndarray, room: int) -> pd.DataFrame:
    """What follows from the first file that a chunk opens, one row for each run of records with the same result.

    The chunk's first file opens at the first record whose ``end`` is above the
    free room. ``free`` is the room left at the end of the chunk, below zero
    after a record that is too large for any file.
    """
    ends = sizes.cumsum()
    begins, following, n = ends - sizes, next_files(ends, room), len(ends)
    last = np.arange(np.searchsorted(begins, room, side="right"))
    files = np.ones(len(last), np.int64)
    while (more := following[last] < n).any():
        files += more
        last = np.where(more, following[np.minimum(last, n - 1)], last)
    free = room - (ends[-1] - begins[last])
    run_ends = np.append((np.diff(free) != 0) | (np.diff(files) != 0), True)
    found = pd.DataFrame({"end": ends[: len(last)], "free": free, "files": files})[run_ends]
    return found.assign(chunk=chunk, total=ends[-1])[["chunk", "end", "free", "files", "total"]]


def chunk_starts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The free room and the number of files before each chunk, from all outcomes in order."""
    chunk, total, opened, free, files = None, 0, True, -1, 0
    for frame in frames:
        starts = []
        for row in frame.itertuples(index=False):
            if row.chunk != chunk:
                free -= 0 if opened else total
                chunk, total, opened = row.chunk, row.total, False
                starts.append((chunk, free, files))
            if not opened and row.end > free:
                opened, free, files = True, row.free, files + row.files
        yield pd.DataFrame(starts, columns=["chunk", "free", "files"])


def with_file_numbers(records: DataFrame, room: int) -> DataFrame:
    """Add ``part``, the number of each record's file (from 1).

    ``records`` has ``chunk`` and ``id``, which give the order, and ``size``. A
    file holds at most ``room``, but at least one record. Pass a stored or
    checkpointed table, since it is read several times.
    """
    sizes = records.select("chunk", "id", "size")

    def describe(frame: pd.DataFrame) -> pd.DataFrame:
        return outcomes(frame["chunk"].iloc[0], frame.sort_values("id")["size"].to_numpy(np.int64), room)

    def cut(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id")
        ends = frame["size"].to_numpy(np.int64).cumsum()
        following, at, part = next_files(ends, room), int(np.searchsorted(ends, frame["free"].iloc[0], side="right")), frame["files"].iloc[0]
        opened = [(0, part)] if at else []
        while at < len(ends):
            part += 1
            opened.append((at, part))
            at = following[at]
        places, parts = zip(*opened, strict=True)
        return pd.DataFrame({"id": frame["id"].to_numpy()[list(places)], "part": parts})

    described = sizes.groupBy("chunk").applyInPandas(describe, "chunk long, end long, free long, files long, total long")
    starts = described.repartition(1).sortWithinPartitions("chunk", "end").mapInPandas(chunk_starts, "chunk long, free long, files long")
    opened = sizes.join(starts, "chunk").groupBy("chunk").applyInPandas(cut, "id long, part long")
    so_far = Window.partitionBy("chunk").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    return records.join(opened, "id", "left").withColumn("part", F.last("part", ignorenulls=True).over(so_far))
