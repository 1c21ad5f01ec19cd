"""A file-backed table with atomic overwrites and upserts."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from tomegraph.sources import filesystem

_COMMIT_DIR_PATTERN = re.compile(r"commits_(\d+)_(\d+)_batch_(-?\d+)")
_DIRS_PER_COMPACTION = 8
_METADATA_FILE = "_table.json"

# Commits written by this process, which it is therefore allowed to delete.
_own_commits: set[str] = set()


class _CommitDir(NamedTuple):
    """A directory containing the merged rows of commits ``first`` through ``last``."""

    first: int
    last: int
    batch_id: int

    @property
    def name(self) -> str:
        return f"commits_{self.first:08d}_{self.last:08d}_batch_{self.batch_id}"


@dataclass(frozen=True)
class StoredTable:
    """A single-writer, merge-on-read table stored as a directory of immutable commits.

    An upsert writes only its own batch, so its cost does not grow with the table. Reads combine the
    commits with ``merge``, which reduces rows of ``schema`` to one row per key and must be associative.
    Without ``merge``, rows are appended. Consecutive small commits are compacted as they accumulate.

    Each commit records its format and schema, and a path with mismatched metadata is rejected.
    Superseded commits are deleted only if this process wrote them. Commits from earlier runs may still have
    readers, so they are retained, and ``superseded`` lists them for a retention job.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether any commit exists at this path."""
        return bool(self._folders())

    def is_stored(self) -> bool:
        """Return whether the path contains a table with matching format, schema and partitioning."""
        commit_dirs = self._folders()
        metadata_path = (
            commit_dirs and f"{self.path}/{max(commit_dirs).name}/{_METADATA_FILE}"
        )
        has_metadata = bool(metadata_path) and filesystem.exists(
            self.spark, metadata_path
        )
        return (
            has_metadata
            and filesystem.read_text(self.spark, metadata_path) == self._description()
        )

    def read(self, predicate: str | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by the next upsert.

        ``predicate`` is a SQL filter applied to committed rows before they are merged.
        """
        return self._read(self._live(), predicate)

    def last_batch_id(self) -> int | None:
        """Return the batch ID of the latest commit, or ``None`` if the table has no commits."""
        active_dirs = self._live()
        return active_dirs[-1].batch_id if active_dirs else None

    def next_batch_id(self) -> int:
        """Return a batch ID greater than all committed batch IDs."""
        last_id = self.last_batch_id()
        return 0 if last_id is None else last_id + 1

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``. Readers see the previous data until the write commits."""
        active_dirs = self._live()
        self._commit(
            rows,
            (
                _CommitDir(0, active_dirs[-1].last + 1, active_dirs[-1].batch_id + 1)
                if active_dirs
                else _CommitDir(0, 0, 0)
            ),
        )
        self._remove_own_superseded()

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch idempotently. Batch IDs must increase, and already committed batches are skipped."""
        active_dirs = self._live()
        if active_dirs and batch_id <= active_dirs[-1].batch_id:
            return
        # Commits compacted by the previous upsert were retained until now for snapshots taken before it.
        self._remove_own_superseded()
        commit_number = active_dirs[-1].last + 1 if active_dirs else 0
        self._commit(
            self._merged(rows), _CommitDir(commit_number, commit_number, batch_id)
        )
        if len(active_dirs) + 1 >= _DIRS_PER_COMPACTION:
            self._compact()

    def superseded(self) -> list[str]:
        """Return the paths of superseded commits, which new readers no longer need."""
        return [
            f"{self.path}/{commit_dir.name}"
            for commit_dir in sorted(set(self._folders()) - set(self._live()))
        ]

    def _compact(self) -> None:
        """Compact consecutive directories with equal commit counts, so each row is rewritten O(log n) times."""
        while True:
            candidate_dirs = self._live()[-_DIRS_PER_COMPACTION:]
            if (
                len(candidate_dirs) < _DIRS_PER_COMPACTION
                or len(
                    {
                        commit_dir.last - commit_dir.first
                        for commit_dir in candidate_dirs
                    }
                )
                > 1
            ):
                return
            self._commit(
                self._read(candidate_dirs),
                _CommitDir(
                    candidate_dirs[0].first,
                    candidate_dirs[-1].last,
                    candidate_dirs[-1].batch_id,
                ),
            )

    def _commit(self, rows: DataFrame, commit_dir: _CommitDir) -> None:
        with filesystem.publishing(
            self.spark, f"{self.path}/{commit_dir.name}"
        ) as staging_dir:
            rows.write.format(self.format).partitionBy(*self.partition_by).save(
                staging_dir
            )
            filesystem.write_text(
                self.spark, f"{staging_dir}/{_METADATA_FILE}", self._description()
            )
        _own_commits.add(f"{self.path}/{commit_dir.name}")

    def _description(self) -> str:
        return json.dumps(
            {
                "format": self.format,
                "schema": self.schema,
                "partition_by": self.partition_by,
            }
        )

    def _remove_own_superseded(self) -> None:
        for commit_path in _own_commits.intersection(self.superseded()):
            filesystem.remove_owned_folder(self.spark, commit_path)
            _own_commits.discard(commit_path)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows).select(rows.columns) if self.merge else rows

    def _read(
        self, commit_dirs: list[_CommitDir], predicate: str | None = None
    ) -> DataFrame:
        if not commit_dirs:
            fields = DataType.fromDDL(self.schema)
            return (
                self.spark.range(0)
                .select([lit(None).cast(f.dataType).alias(f.name) for f in fields])
                .limit(0)
            )
        paths = [f"{self.path}/{commit_dir.name}" for commit_dir in commit_dirs]
        reader = self.spark.read.schema(self.schema).format(self.format)
        # Spark's partition discovery supports only one root path, so load partitioned commits separately.
        df = (
            reduce(DataFrame.union, map(reader.load, paths))
            if self.partition_by
            else reader.load(paths)
        )
        df = df.filter(predicate) if predicate else df
        return self._merged(df) if len(commit_dirs) > 1 else df

    def _folders(self) -> list[_CommitDir]:
        matches = map(
            _COMMIT_DIR_PATTERN.fullmatch,
            filesystem.list_names(self.spark, self.path, "commits_*"),
        )
        return [_CommitDir(*map(int, match.groups())) for match in matches if match]

    def _live(self) -> list[_CommitDir]:
        """Return the minimal set of directories that covers every commit, oldest first."""
        if self.exists() and not self.is_stored():
            raise ValueError(
                f"{self.path} holds another kind of table than {self.format} of {self.schema}."
            )
        active_dirs: list[_CommitDir] = []
        for commit_dir in sorted(
            self._folders(), key=lambda commit_dir: (commit_dir.first, -commit_dir.last)
        ):
            if not active_dirs or commit_dir.first > active_dirs[-1].last:
                active_dirs.append(commit_dir)
        return active_dirs
