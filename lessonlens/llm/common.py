"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.session import job_dir
from lessonlens.sinks import hadoop_fs


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An exported corpus table (documents, labels, pages, embeddings or conversations)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


MADE: list[str] = []  # folders of the tables that this process stored and still has


def stored(df: DataFrame, name: str, replaces: DataFrame | None = None) -> DataFrame:
    """``df`` written once as a compressed table in the shared folder, and read back.

    The table outlives lost executors, and later steps may read it several
    times without computing it again. ``replaces`` names a stored table that
    nothing needs once this one is written.
    """
    path = job_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    MADE.append(path)
    if replaces is not None:
        discard(replaces)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete a table that :func:`stored` returned; other tables stay."""
    files = table.inputFiles()
    remove(table.sparkSession, [path for path in MADE if files and same_folder(files[0], path)])


def same_folder(file: str, folder: str) -> bool:
    """Whether a file lies in a folder, however many slashes follow their schemes."""
    plain = [re.sub("^([a-z0-9]+:)/+", r"\1/", x if ":" in x else f"file:{x}") for x in (file, folder)]
    return plain[0].startswith(f"{plain[1]}/")


def remove(spark: SparkSession, folders: list[str]) -> None:
    """Delete tables by the folders that :data:`MADE` lists."""
    for folder in folders:
        hadoop_fs.remove_own_folder(spark, folder)
        MADE.remove(folder)


SLOTS = 2**26  # bits that mark ids, 8 MB in all


def likely_in(table: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Add ``likely``: false for rows whose ``key`` is surely not among ``ids``, a table of one column.

    Each id marks one of a fixed number of bits, which travel to the rows. So
    wide rows can be left out before a join has to shuffle them, whatever the
    number of ids. A few rows are marked by chance.
    """

    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(SLOTS))

    marked = slot(ids.columns[0])
    marks = ids.groupBy(F.bitmap_bucket_number(marked).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(marked)).alias("bits")
    )
    place = F.bitmap_bit_position(slot(key))
    byte = F.conv(F.hex(F.substr("bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    likely = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    found = table.withColumn("block", F.bitmap_bucket_number(slot(key))).join(F.broadcast(marks), "block", "left")
    return found.select(*table.columns, likely.alias("likely"))


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder`` (default: the TOKENIZER_DIR variable).

    The file is read where the job starts and travels to the executors with
    the tasks, so only the submitting machine needs it.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
