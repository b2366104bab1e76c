"""Web archives (WARC 1.1, one gzip member for each record) as a Spark data source.

    spark.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder)

Archives are splittable although they are compressed. A task takes a range of bytes, looks
for the two magic bytes of gzip and the method byte, and tries to decode a WARC header there;
the first place where this works is a record. From there it reads on, record by record, and
owns those that start inside its range. Folders are any that pyarrow can open, such as
file, hdfs, s3 or gs paths.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from lessonlens.llm.common import read_corpus, stored
from lessonlens.session import job_dir

MAGIC = b"\x1f\x8b\x08"
GZIP = 31  # zlib's code for a gzip member with its header
STEP = 1 << 16  # bytes read at a time
RANGE = 1 << 26  # bytes of an archive that one task reads by default
LONGEST_HEADER = 1 << 16
FILES = "_archives.json"  # names the files of finished writes; others are left from failed tasks
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SMALLEST_REVISIT = 100  # shorter payloads are always written in full

# payload_digest is a bare hexadecimal SHA-256. A revisit has no payload of its own;
# payload_bytes and payload_digest describe the one it refers to.
RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def member(record: dict, written_at: str) -> bytes:
    """One record as a gzip member."""
    payload = b"" if record["record_type"] == "revisit" else record["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_bytes']}\r\n\r\n"
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": written_at,
        "WARC-Target-URI": record["target_uri"] and quote(record["target_uri"], safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{record['payload_digest']}",
        "WARC-Refers-To": record["refers_to"] and f"<{record['refers_to']}>",
        "WARC-Profile": SAME_PAYLOAD if record["record_type"] == "revisit" else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + len(payload),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    pack = zlib.compressobj(wbits=GZIP)
    out = [pack.compress(f"WARC/1.1\r\n{head}\r\n{http}".encode())]
    # Data that can't be compressed is stored as it is. Pages that are archives themselves
    # are therefore cut inside the magic bytes, so that no reader takes their records for ours.
    for i, piece in enumerate(payload.split(MAGIC)):
        if i:
            out += [pack.compress(MAGIC[:1]), pack.flush(zlib.Z_SYNC_FLUSH), pack.compress(MAGIC[1:])]
        out.append(pack.compress(piece))
    return b"".join([*out, pack.compress(b"\r\n\r\n"), pack.flush()])


def header(data: bytes) -> dict[str, str] | None:
    """The fields of the WARC header that opens ``data``, in lower case; None if there is none."""
    head, end, _ = data[:LONGEST_HEADER].partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    known = version.startswith("WARC/1.") and "warc-type" in fields and fields.get("content-length", "").isdigit()
    return fields if end and known else None


def starts_record(file: pa.NativeFile, at: int) -> bool:
    """Whether a gzip member with a WARC header starts at a place that holds the magic bytes."""
    file.seek(at)
    unpack, head = zlib.decompressobj(GZIP), b""
    try:
        while len(head) < LONGEST_HEADER and b"\r\n\r\n" not in head and not unpack.eof:
            if not (data := file.read(STEP)):
                break
            head += unpack.decompress(data, LONGEST_HEADER)
    except zlib.error:
        return False
    return header(head) is not None


def first_record(file: pa.NativeFile, start: int, end: int) -> int | None:
    """Where the first record that starts in [start, end) begins."""
    while start < end:
        file.seek(start)
        data = file.read(min(STEP, end - start) + len(MAGIC) - 1)
        at = data.find(MAGIC)
        while at >= 0:
            if starts_record(file, start + at):
                return start + at
            at = data.find(MAGIC, at + 1)
        start += STEP
    return None


def records(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The decompressed records that start in [start, end)."""
    at = first_record(file, start, end)
    if at is None:
        return
    file.seek(at)
    rest = b""
    while at < end:
        unpack, out = zlib.decompressobj(GZIP), []
        while not unpack.eof:
            data = rest or file.read(STEP)
            if not data:
                if out or unpack.unconsumed_tail:
                    raise ValueError(f"the archive ends inside the record at byte {at}")
                return
            out.append(unpack.decompress(data))
            rest = unpack.unused_data
            at += len(data) - len(rest)
        yield b"".join(out)


def parsed(record: bytes) -> tuple:
    """A decompressed record in the order of :data:`RECORD`."""
    fields = header(record)
    if fields is None:
        raise ValueError(f"not a WARC record: {record[:40]!r}")
    begin = record.index(b"\r\n\r\n") + 4
    block = record[begin : begin + int(fields["content-length"])]
    length, payload = len(block), block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = len(payload)
        if fields["warc-type"] == "revisit":
            lines = (line.partition(b":") for line in http.lower().split(b"\r\n"))
            length = next((int(v) for k, _, v in lines if k == b"content-length"), None)
    named = [fields.get(f"warc-{k}", "").strip("<>") or None for k in ("record-id", "type", "target-uri", "refers-to")]
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    return (*named, digest, length, None if fields["warc-type"] == "revisit" else payload)


@dataclass
class Range(InputPartition):
    path: str
    start: int
    end: int


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, step: int):
        self.folder, self.step = folder, step

    def partitions(self) -> list[Range]:
        """Byte ranges of all archives: those that finished writes name, or every ``.warc.gz`` in the folder."""
        files, folder = fs.FileSystem.from_uri(self.folder)
        found = {f.base_name: f for f in files.get_file_info(fs.FileSelector(folder)) if f.base_name.endswith(".warc.gz")}
        lists = [f for f in files.get_file_info(fs.FileSelector(folder)) if f.base_name.endswith(FILES)]
        if lists:
            names = [name for f in lists for name in json.loads(files.open_input_file(f.path).read())]
            found = {name: found[name] for name in names}
        return [
            Range(f.path, start, min(start + self.step, f.size))
            for f in found.values()
            for start in range(0, f.size, self.step)
        ] or [Range("", 0, 0)]

    def read(self, partition: Range) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        files, _ = fs.FileSystem.from_uri(self.folder)
        names = [c.split()[0] for c in RECORD.split(", ")]
        types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        rows: list[tuple] = []
        size = 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

        with files.open_input_file(partition.path) as file:
            for record in records(file, partition.start, partition.end):
                rows.append(parsed(record))
                size += len(record)
                if size > 64 * STEP:
                    yield batch()
                    rows, size = [], 0
        if rows:
            yield batch()


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, folder = fs.FileSystem.from_uri(self.folder)
        files.create_dir(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with files.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                for i in range(len(batch)):
                    out.write(member({c: batch.column(c)[i].as_py() for c in batch.schema.names}, now))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        """Name the finished files at once, so that readers see the whole write or nothing of it."""
        files, folder = fs.FileSystem.from_uri(self.folder)
        files.create_dir(folder)
        target = f"{folder}/{uuid.uuid4().hex}{FILES}"
        with files.open_output_stream(f"{target}.part", compression=None) as out:
            out.write(json.dumps([m.name for m in messages if m]).encode())
        files.move(f"{target}.part", target)


class WarcSource(DataSource):
    """Option ``rangeBytes`` sets how much of an archive one task reads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], int(self.options.get("rangeBytes", RANGE)))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; choose another folder to start anew")
        return WarcWriter(self.options["path"])


def page_records(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, html) as records; later copies of a payload become revisits.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest page_id is
    the response that all others refer to. A null html is an empty payload. Rows repeated
    with the same page_id are alike: all of them are responses if one is. Pages without an id
    refer to others, but are never referred to.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("payload_digest"), F.length("payload").cast("long").alias("payload_bytes")
    )
    copies = (
        rows.where(F.col("payload_bytes") >= SMALLEST_REVISIT)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    )
    repeated = stored(copies.where((F.col("copies") > 1) & F.col("first").isNotNull()), "repeated-payloads")
    # A payload that makes up over a thousandth of all copies is looked up in each task, so
    # that its pages don't meet in one; there are fewer than a thousand of those.
    total = repeated.agg(F.sum("copies")).first()[0] or 0
    common = repeated.where(F.col("copies") * 1000 > total).select("payload_digest", F.col("first").alias("first_common"))
    rare = repeated.where(F.col("copies") * 1000 <= total).select(F.col("payload_digest").alias("rare_key"), "first")
    marked = rows.join(F.broadcast(common), "payload_digest", "left")
    # Pages found already get keys of their own, which spread them over all tasks.
    key = F.when(F.col("first_common").isNull(), F.col("payload_digest")).otherwise(F.col("page_id").cast("string"))
    first = F.coalesce("first_common", "first")
    revisit = F.coalesce(first != F.col("page_id"), first.isNotNull())
    return marked.join(rare, key == F.col("rare_key"), "left").select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))).alias("record_id"),
        F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")).alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(revisit, F.concat(F.lit("urn:page:"), first)).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages as web archives into ``folder`` and return the records of all archives there."""
    spark = pages.sparkSession
    spark.dataSource.register(WarcSource)
    page_records(pages).write.format("warc").mode("append").save(folder)
    return spark.read.format("warc").load(folder)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages, written as archives and read back; the digests of stored payloads are computed anew."""
    records_ = archive(read_corpus(spark, data_dir, "pages"), job_dir(spark, "page-archives"))

    def page(record_id: str) -> F.Column:
        return F.expr(f"try_cast(substring_index({record_id}, ':', -1) AS long)")

    return records_.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
