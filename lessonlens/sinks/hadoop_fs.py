"""Small file moves through the Hadoop FileSystem of the session.

Spark writes folders of part files; publishing one named file needs a copy
through the same filesystem API Spark itself uses, so this works on any
scheme Spark can write (``file://``, ``hdfs://``, ``s3a://``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, conf


def list_files(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath, _ = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [str(st.getPath().toString()) for st in fs.listStatus(hpath) if st.isFile()]


def copy_file(spark: SparkSession, src: str, dst: str) -> None:
    """Copy one file, replacing ``dst`` if it exists.

    The copy is written under a temporary name beside ``dst`` and renamed when
    complete, so ``dst`` never holds half a file.
    """
    jvm = spark.sparkContext._jvm
    src_fs, src_path, conf = _fs(spark, src)
    dst_fs, dst_path, _ = _fs(spark, dst)
    dst_fs.mkdirs(dst_path.getParent())
    part = jvm.org.apache.hadoop.fs.Path(dst_path.getParent(), f".{dst_path.getName()}.{uuid.uuid4().hex}")
    if not jvm.org.apache.hadoop.fs.FileUtil.copy(src_fs, src_path, dst_fs, part, False, True, conf):
        raise OSError(f"could not copy {src} to {dst}")
    if not dst_fs.rename(part, dst_path):  # some filesystems do not rename onto a file
        dst_fs.delete(dst_path, False)
        if not dst_fs.rename(part, dst_path):
            raise OSError(f"could not move the copy of {src} to {dst}")


def read_text(spark: SparkSession, path: str) -> str:
    """The content of one small text file."""
    return spark.read.text(path, wholetext=True).first()[0]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file at once: it is written beside ``path`` and renamed. It must not exist yet."""
    fs, hpath, _ = _fs(spark, path)
    part = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{hpath.getParent()}/.{uuid.uuid4().hex}")
    out = fs.create(part, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(hpath) or not fs.rename(part, hpath):
        fs.delete(part, False)
        raise FileExistsError(f"{path} was written by another job")


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file that says a step is finished."""
    fs, hpath, _ = _fs(spark, path)
    fs.create(hpath, True).close()


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder this run created (never a caller's path)."""
    fs, hpath, _ = _fs(spark, folder)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files in a folder (0 if it does not exist)."""
    fs, hpath, _ = _fs(spark, path)
    return fs.getContentSummary(hpath).getLength() if fs.exists(hpath) else 0


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder`` (empty if it does not exist)."""
    fs, hpath, _ = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [str(st.getPath().getName()) for st in fs.listStatus(hpath) if st.isDirectory()]
