"""File utilities for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    path: str
    size: int


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        return []
    # Concatenate in the JVM, since fetching a long listing entry by entry takes seconds.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(listing.split("\0"))


def data_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """List the file or directory entries at `path` by name, skipping hidden ones as Spark does."""
    fs, hadoop_path = resolve_path(spark, path)
    files = [
        FileInfo(s.getPath().toString(), s.getLen()) for s in fs.listStatus(hadoop_path)
    ]
    return sorted(file for file in files if file.path.rpartition("/")[2][0] not in "._")


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below `path`."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a directory to `new_path`, which must not already exist."""
    fs, source_path = resolve_path(spark, path)
    _, target_path = resolve_path(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {path} to {new_path}")


def read_head(spark: SparkSession, path: str, size: int = 1 << 20) -> str:
    """Read up to `size` bytes from the start of a file, decompressing based on its extension."""
    fs, hadoop_path = resolve_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        if codec is not None:
            stream = codec.createInputStream(stream)
        return bytes(stream.readNBytes(size)).decode("utf-8-sig", errors="replace")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    fs, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")
