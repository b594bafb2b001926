"""Versioned Parquet tables with atomic, idempotent commits.

Each write goes to a new subdirectory and becomes visible only once Spark has written its
``_SUCCESS`` marker. Nothing is overwritten, renamed or deleted, so commits are atomic on object
stores too. The directory name includes a *label*, an idempotency key that lets a job skip work it
has already committed. Concurrent writers are not supported.
"""

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orthant.sources import filesystem
from orthant.sources.tables import SUCCESS_MARKER_OPTIONS

logger = logging.getLogger(__name__)

INITIAL_LOAD_LABEL = "initial"

# Compact an upsert table once its unmerged commits reach this fraction of the base size or this count.
_MAX_UNMERGED_FRACTION = 0.25
_MAX_UNMERGED_COMMITS = 30


class _Commit(NamedTuple):
    """A single write. A ``complete`` commit is a full snapshot that supersedes all earlier ones."""

    number: int
    attempt: str
    complete: bool
    label: str

    @classmethod
    def parse(cls, folder: str) -> "_Commit":
        number, attempt, commit_type, label = folder.removeprefix("commit=").split(".")
        return cls(int(number), attempt, commit_type == "all", label)

    @property
    def folder(self) -> str:
        commit_type = "all" if self.complete else "part"
        return f"commit={self.number:09d}.{self.attempt}.{commit_type}.{self.label}"


class AppendTable:
    """An append-only table containing the rows of all its commits."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema.toNullable()
        self.partition_by = partition_by
        self._known_commits: list[_Commit] = []

    def commit(self, label: str, compute: Callable[[], DataFrame]) -> bool:
        """Commit the result of ``compute``. Skip it and return False if ``label`` already exists."""
        return self._commit(label, compute, complete=False)

    def labels(self) -> list[str]:
        """Return the labels of all successful commits, oldest first."""
        return [commit.label for commit in self._commits()]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._read(self._live_folders())

    def superseded(self) -> list[str]:
        """Return the directories whose data files can be deleted once no reader uses an old version."""
        all_folders = self._folders(self._commits())
        live_folders = set(self._live_folders())
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in live_folders
        ]

    def _commit(
        self, label: str, compute: Callable[[], DataFrame], complete: bool
    ) -> bool:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
            raise ValueError(
                f"a label consists of letters, digits, '_' and '-', got {label!r}"
            )
        prior_commits = self._commits()
        if any(commit.label == label for commit in prior_commits):
            logger.info("Skipping %s, which %s has already", label, self.path)
            return False
        number = prior_commits[-1].number + 1 if prior_commits else 0
        folder = _Commit(number, uuid.uuid4().hex[:8], complete, label).folder
        writer = (
            compute()
            .select(*self.schema.names)
            .to(self.schema)
            .write.options(**SUCCESS_MARKER_OPTIONS)
        )
        writer.partitionBy(*self.partition_by).parquet(f"{self.path}/{folder}")
        logger.info("Committed %s to %s", label, self.path)
        return True

    def _commits(self) -> list[_Commit]:
        """Return all successful commits. They are immutable and sequential, so only new ones are listed."""
        commits = self._known_commits or self._finished("*")
        while commits and (
            next_commits := self._finished(f"{commits[-1].number + 1:09d}.*")
        ):
            commits = commits + next_commits
        self._known_commits = commits
        return commits

    def _finished(self, pattern: str) -> list[_Commit]:
        markers = filesystem.matching(
            self.spark, self.path, f"commit={pattern}/_SUCCESS"
        )
        return [_Commit.parse(marker.partition("/")[0]) for marker in markers]

    def _folders(self, commits: list[_Commit]) -> list[str]:
        return [commit.folder for commit in commits]

    def _live_folders(self) -> list[str]:
        commits = self._commits()
        last_snapshot_idx = max(
            (i for i, commit in enumerate(commits) if commit.complete), default=0
        )
        return self._folders(commits[last_snapshot_idx:])

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        paths = [filesystem.escape_glob(f"{self.path}/{folder}") for folder in folders]
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)


class SnapshotTable(AppendTable):
    """A table where each commit is a full snapshot that replaces the previous one."""

    def commit(self, label: str, compute: Callable[[], DataFrame]) -> bool:
        return self._commit(label, compute, complete=True)


class PartitionedTable(AppendTable):
    """A table partitioned by one column, where a commit replaces only the partitions it writes."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_col: str
    ):
        super().__init__(spark, path, schema, [partition_col])

    def _folders(self, commits: list[_Commit]) -> list[str]:
        commit_folders = {commit.folder for commit in commits}
        partitions = filesystem.matching(self.spark, self.path, "commit=*/*=*")
        return [
            folder
            for folder in partitions
            if folder.partition("/")[0] in commit_folders
        ]

    def _live_folders(self) -> list[str]:
        latest_by_partition = {
            folder.partition("/")[2]: folder for folder in super()._live_folders()
        }
        return list(latest_by_partition.values())


class UpsertTable(AppendTable):
    """A merge-on-read table that applies each commit with ``merge(existing_rows, new_rows)``.

    Rewriting a large table for every small batch is too expensive, so batches are stored as deltas
    and merged at read time until they are large enough to justify compaction. ``merge`` must give
    the same result whether batches are applied together or one at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self.merge = merge

    def commit(self, label: str, compute: Callable[[], DataFrame]) -> bool:
        if self._is_rewrite_due():
            return self.rewrite(label, compute)
        return super().commit(label, compute)

    def fill(self, df: DataFrame) -> bool:
        """Initialize the table with ``df``, which must need no merging. Return whether it was new."""
        return not self.labels() and self._commit(
            INITIAL_LOAD_LABEL, lambda: df, complete=True
        )

    def rewrite(self, label: str, compute: Callable[[], DataFrame]) -> bool:
        """Like ``commit``, but compact the table immediately."""

        def compact() -> DataFrame:
            folders = self._live_folders()
            new_rows = (
                compute().select(*self.schema.names).union(self._read(folders[1:]))
            )
            return self.merge(self._read(folders[:1]), new_rows)

        return self._commit(label, compact, complete=True)

    def read(self) -> DataFrame:
        folders = self._live_folders()
        base_df = self._read(folders[:1])
        delta_folders = folders[1:]
        return (
            self.merge(base_df, self._read(delta_folders)) if delta_folders else base_df
        )

    def read_unmerged(self) -> DataFrame:
        """Read the base and delta rows as stored, including those that a merge would replace."""
        return super().read()

    def _is_rewrite_due(self) -> bool:
        sizes = [
            filesystem.size(self.spark, f"{self.path}/{f}")
            for f in self._live_folders()
        ]
        base_bytes = sum(sizes[:1])
        delta_bytes = sum(sizes[1:])
        return (
            delta_bytes >= _MAX_UNMERGED_FRACTION * base_bytes
            or len(sizes) > _MAX_UNMERGED_COMMITS
        )
