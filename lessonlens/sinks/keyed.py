"""Tables that are updated by key, in place and all at once.

The rows lie in parts, found from their key. An update reads and rewrites only
the parts its rows belong to, always as new files, and then one small file
names the parts of the new version. Readers see the old version or the new one,
never a mixture, and a failed update leaves the old one as it was. Marks, such
as the last export loaded, are kept with the version and change with it.

One job at a time may update a table. Files of earlier versions stay, for
readers still at work; ``unused`` lists them for whoever owns the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens.sinks import hadoop_fs

PART = "part"


def by_range(key: str, width: int) -> Column:
    """Parts of ``width`` neighbouring keys: new keys of a counter share a few parts."""
    return F.coalesce(F.floor(F.col(key) / width), F.lit(-1)).cast("long")


def by_hash(key: str, parts: int) -> Column:
    """A fixed number of parts of about equal size."""
    return F.pmod(F.xxhash64(key), F.lit(parts))


@dataclass
class Version:
    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)  # part: folder with its files
    marks: dict[str, str] = field(default_factory=dict)


class KeyedTable:
    """``part`` gives the part of a row and must stay the same for the life of the table."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part: Column):
        self.spark, self.path, self.schema, self.part = spark, path.rstrip("/"), schema, part

    def version(self) -> Version:
        """The newest version; number 0 while nothing was written."""
        names = hadoop_fs.list_files(self.spark, f"{self.path}/versions")
        numbers = [int(n.rsplit("/", 1)[-1]) for n in names if n.rsplit("/", 1)[-1].isdigit()]
        if not numbers:
            return Version()
        return Version(**json.loads(hadoop_fs.read_text(self.spark, f"{self.path}/versions/{max(numbers)}")))

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """The rows of the newest version, of all parts or of those given."""
        return self._rows(self.version(), parts)

    def _rows(self, version: Version, parts: list[int] | None) -> DataFrame:
        wanted = version.parts if parts is None else [str(p) for p in parts if str(p) in version.parts]
        paths = [f"{self.path}/{version.parts[p]}/{PART}={p}" for p in wanted]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def parts_of(self, rows: DataFrame) -> list[int]:
        return sorted(r[0] for r in rows.select(self.part.alias(PART)).distinct().collect())

    def matching(self, rows: DataFrame) -> DataFrame:
        """The stored rows of all parts that ``rows`` belong to; other parts are not read."""
        return self.read(self.parts_of(rows))

    def update(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        marks: dict[str, str] | None = None,
    ) -> list[int]:
        """Replace the parts that ``changes`` belong to by ``merge(stored rows, changes)``.

        ``changes`` is read twice, and each part's result must stay in that part.
        Returns the parts that were written anew.
        """
        old = self.version()
        touched = self.parts_of(changes)
        folder = f"data/{uuid.uuid4().hex}"
        if touched:
            merged = merge(self._rows(old, touched), changes).select(*self.schema.fieldNames())
            rows = merged.withColumn(PART, self.part)
            # A range shuffle on part and key gives each part few files and splits a large one.
            rows.repartitionByRange(PART, self.schema.fieldNames()[0]).write.partitionBy(PART).parquet(
                f"{self.path}/{folder}"
            )
        filled = {n.split("=", 1)[1] for n in hadoop_fs.list_dirs(self.spark, f"{self.path}/{folder}") if "=" in n}
        kept = {p: f for p, f in old.parts.items() if int(p) not in set(touched)}
        new = Version(old.number + 1, kept | dict.fromkeys(sorted(filled), folder), old.marks | (marks or {}))
        hadoop_fs.write_text(self.spark, f"{self.path}/versions/{new.number}", json.dumps(vars(new)))
        return touched

    def unused(self) -> list[str]:
        """Folders of parts that the newest version no longer reads."""
        used = {f"{folder}/{PART}={p}" for p, folder in self.version().parts.items()}
        folders = [f"data/{d}" for d in hadoop_fs.list_dirs(self.spark, f"{self.path}/data")]
        found = [f"{f}/{d}" for f in folders for d in hadoop_fs.list_dirs(self.spark, f"{self.path}/{f}") if "=" in d]
        return [f"{self.path}/{f}" for f in found if f not in used]
