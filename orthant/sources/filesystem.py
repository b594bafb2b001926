"""File operations that the DataFrame API lacks, implemented with the Hadoop FileSystem API."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _open(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match the glob ``pattern``."""
    fs, hadoop_path = _open(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = fs.globStatus(hadoop_path) or []
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(status.getPath().toString().split("/")[-depth:]) for status in statuses
    )


def make_dir(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` if it does not exist."""
    fs, hadoop_path = _open(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not exist."""
    fs, source_path = _open(spark, source)
    if exists(spark, target) or not fs.rename(source_path, _open(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a single line of text to a new file at ``path``."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(f"{line}\n", "utf-8"))


def delete_owned_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on one that the caller just created and named."""
    fs, hadoop_path = _open(spark, path)
    fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every node."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape the glob characters in ``path`` so that readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _open(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
