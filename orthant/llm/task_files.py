"""Binary file I/O performed directly by tasks, on storage shared by all executors.

Each task attempt writes to unique file names, and a file is valid only once it is listed in a
table that Spark has committed. Orphaned files from a lost executor are never read or overwritten.
"""

import posixpath
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from orthant.sources import filesystem


def create_folder(spark: SparkSession, path: str) -> str:
    """Create the folder ``path``, which must not exist, and return its full URI."""
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    filesystem.make_dir(spark, path)
    return filesystem.qualify_path(spark, path)


def attempt_file_name(file_idx: int, suffix: str) -> str:
    """Return a file name unique to this task attempt. Names sort by partition, then file index."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_idx:05d}-{uuid.uuid4().hex}{suffix}"


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing."""
    arrow_fs, path = _resolve_filesystem(uri)
    arrow_fs.create_dir(posixpath.dirname(path))
    return arrow_fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    arrow_fs, path = _resolve_filesystem(uri)
    return arrow_fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop leaves paths unescaped and uses the s3a scheme, whereas PyArrow expects s3.
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
