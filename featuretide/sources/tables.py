"""Parquet tables with exactly-once append, overwrite and upsert.

A table is a directory of commits. Each commit is written under a hidden name and then renamed, so
it becomes visible atomically. Its name records the load that wrote it, which makes retrying that
load after a crash a no-op. This requires a file system with atomic directory renames, as Spark's
own streaming checkpoints do, and a single writer per table at a time.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from featuretide.session import session_settings
from featuretide.sources.folders import Folder

_COMMIT_NAME = re.compile(r"(?:commit=)?(\d+)-(\d+)-(\w+)-(-?\d+)")

_MARKERS = "_last"

# Spark's default timestamp encoding has no Parquet statistics, which prevents data skipping.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class Load(NamedTuple):
    """A writer's unit of work, such as a micro-batch or a day. Numbers increase monotonically."""

    writer: str
    number: int


class _Commit(NamedTuple):
    """A data directory that supersedes earlier commits from sequence number ``first`` onward."""

    sequence: int
    first: int
    load: Load
    name: str


class Table:
    """Base class for tables with a declared schema and atomic, idempotent commits."""

    _name_prefix = ""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._recent_commits())

    def last_load(self, writer: str) -> int | None:
        """Return the number of the writer's last committed load, if any."""
        loads = (commit.load for commit in self._recent_commits())
        return max(
            (load.number for load in loads if load.writer == writer), default=None
        )

    def has(self, load: Load) -> bool:
        """Return whether the load has already been committed."""
        last_number = self.last_load(load.writer)
        return last_number is not None and load.number <= last_number

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        nulls = (
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(1).select(*nulls).limit(0)

    def _commits(self) -> list[_Commit]:
        return _parse_commits(self._folder.names())

    def _recent_commits(self) -> list[_Commit]:
        """Return commits in sequence order, including at least each writer's latest."""
        return self._commits()

    def _next_commit(self, load: Load | None, first: int | None = None) -> _Commit:
        commits = self._recent_commits()
        sequence = commits[-1].sequence + 1 if commits else 0
        load = load or Load("run", sequence)
        first = sequence if first is None else first
        name = f"{self._name_prefix}{sequence:08d}-{first}-{load.writer}-{load.number}"
        if not _COMMIT_NAME.fullmatch(name):
            raise ValueError(
                f"{load.writer!r} has other characters than letters, digits and _."
            )
        return _Commit(sequence, first, load, name)

    def _write(
        self,
        df: DataFrame,
        commit: _Commit,
        should_discard: Callable[[str], bool] | None = None,
    ) -> None:
        writer = df.select(*self.schema.names).write
        write = partial(writer.parquet, partitionBy=self.partition_by)
        with session_settings(df.sparkSession, _WRITE_SETTINGS):
            self._folder.create(commit.name, write, should_discard)

    def _is_empty(self, path: str) -> bool:
        return self._scan([path]).isEmpty()

    def _paths(self, commits: Sequence[_Commit]) -> list[str]:
        return [self._folder.path_of(commit.name) for commit in commits]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.empty()
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names)
        )


class AppendTable(Table):
    """An append-only table whose directory any Parquet reader or file stream can read.

    Appends avoid listing the commits, so their cost does not grow with the commit count. Each
    writer has a marker naming its last attempted commit and the previous one, in case that failed.
    """

    _name_prefix = "commit="

    def append(self, df: DataFrame, load: Load | None = None) -> None:
        """Append ``df``, unless it is empty or the load has already been committed."""
        if load is None or not self.has(load):
            commit = self._next_commit(load)
            self._announce(commit)
            self._write(df, commit, self._is_empty)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._scan([self.path] if self.exists() else [])

    def last_appended(self) -> DataFrame:
        """Read the rows of the latest commit."""
        return self._scan(self._paths(self._recent_commits()[-1:]))

    def last_sequence(self) -> int:
        """Return the sequence number of the latest commit, or -1 if there is none."""
        return max((commit.sequence for commit in self._recent_commits()), default=-1)

    def archive_before(self, sequence: int, archive_name: str) -> None:
        """Move commits before ``sequence`` to a sibling table, so streams stop listing them."""
        parent, _, table_name = self.path.rpartition("/")
        folder = Folder(self.spark, parent)
        for commit in self._commits():
            if commit.sequence < sequence:
                folder.rename(
                    f"{table_name}/{commit.name}", f"{archive_name}/{commit.name}"
                )

    @cached_property
    def _markers(self) -> Folder:
        return Folder(self.spark, self._folder.path_of(_MARKERS))

    def _recent_commits(self) -> list[_Commit]:
        names = [name for marker in self._markers.names() for name in marker.split("+")]
        return (
            _parse_commits(filter(self._folder.holds, names))
            if names
            else self._commits()
        )

    def _announce(self, commit: _Commit) -> None:
        def is_same_writer(other: _Commit) -> bool:
            return other.load.writer == commit.load.writer

        last_committed = list(filter(is_same_writer, self._recent_commits()))[-1:]
        new_marker = "+".join(entry.name for entry in (*last_committed, commit))
        old_markers = [
            name
            for name in self._markers.names()
            if is_same_writer(_parse_commits(name.split("+"))[0])
        ]
        if not old_markers:
            self._markers.mark(new_marker)
        elif old_markers != [new_marker]:
            self._markers.rename(old_markers[0], new_marker)


class SnapshotTable(Table):
    """A table that is overwritten atomically. Readers see either the old or the new snapshot.

    An overwrite never deletes data written by an earlier run; :meth:`superseded` lists those
    directories for retention cleanup.
    """

    def replace(self, df: DataFrame, load: Load | None = None) -> None:
        """Overwrite the table with ``df``, unless the load has already been committed.

        Without a load, nothing is committed if ``df`` matches the current snapshot.
        """
        if load is None:
            self._supersede(df, self._next_commit(load, first=0), self._is_current)
        elif not self.has(load):
            self._supersede(df, self._next_commit(load, first=0))

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._scan(self.live_folders())

    def live_folders(self) -> list[str]:
        """List the Parquet directories that make up the current snapshot."""
        return self._paths(_active_commits(self._commits()))

    def superseded(self) -> list[str]:
        """List the directories that new readers and writers no longer need."""
        commits = self._commits()
        retained = _retained_commit_names(commits)
        return self._paths(
            [commit for commit in commits if commit.name not in retained]
        )

    def _supersede(
        self,
        df: DataFrame,
        commit: _Commit,
        should_discard: Callable[[str], bool] | None = None,
    ) -> None:
        # Retain the previous snapshot for in-flight readers.
        retained = _retained_commit_names(self._commits())
        self._write(df, commit, should_discard)
        self._folder.remove_created(keep=[*retained, commit.name])

    def _is_current(self, path: str) -> bool:
        return self.exists() and _checksum(self._scan([path])) == _checksum(self.read())


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one row per key, maintained by upserts.

    ``merge`` reduces rows in the table's schema to one per key, e.g. by keeping the latest or
    summing counters. Merging incrementally must give the same result as merging all rows at once.

    An upsert writes only a delta, so its cost scales with the change rather than the table. Once
    there are ``fold_after`` active commits, the newer ones are compacted into one. An older commit
    is rewritten only when the commits after it add up to at least its size in bytes. If
    ``order_by`` is set, files are sorted by that column to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        fold_after: int = 16,
        order_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self._merge = merge
        self._fold_after = fold_after
        self._order_by = order_by

    def upsert(self, df: DataFrame, load: Load | None = None) -> None:
        """Merge ``df`` into the table, unless the load has already been committed.

        A load is recorded even if it has no rows.
        """
        if load is not None and self.has(load):
            return
        df = df.select(*self.schema.names)
        active = _active_commits(self._commits())
        if len(active) < self._fold_after:
            should_discard = None if load else self._is_empty
            self._write(self._laid_out(df), self._next_commit(load), should_discard)
            return
        sizes = [self._folder.size_of(commit.name) for commit in active]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -1
        )
        combined_df = df.unionByName(self._scan(self._paths(active[start:])))
        self._supersede(
            self._laid_out(combined_df), self._next_commit(load, active[start].first)
        )

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current row for each key, applying ``prefilter`` before merging."""
        paths = self.live_folders()
        df = prefilter(self._scan(paths))
        return self._merge(df).select(*self.schema.names) if len(paths) > 1 else df

    def _laid_out(self, df: DataFrame) -> DataFrame:
        merged_df = self._merge(df)
        if self._order_by is None:
            return merged_df
        return merged_df.repartitionByRange(self._order_by).sortWithinPartitions(
            self._order_by
        )


def superseded_folders(spark: SparkSession, table: str) -> DataFrame:
    """List a table's directories that are superseded by later commits and safe to delete.

    Jobs never delete data written by an earlier run. Use this list for retention cleanup.
    """
    paths = SnapshotTable(spark, table, "folder string").superseded()
    return spark.range(1).select(
        explode(lit(paths).cast("array<string>")).alias("folder")
    )


def _parse_commits(names: Iterable[str]) -> list[_Commit]:
    return sorted(
        _Commit(int(match[1]), int(match[2]), Load(match[3], int(match[4])), match[0])
        for match in filter(None, map(_COMMIT_NAME.fullmatch, names))
    )


def _checksum(df: DataFrame) -> tuple:
    """Return the row count and sum of row hashes, with null flags since xxhash64 skips nulls."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return tuple(df.agg(count("*"), F.sum(row_hash.cast("decimal(28)"))).first())


def _retained_commit_names(commits: Sequence[_Commit]) -> set[str]:
    """Return the names of the active commits and of each writer's latest, needed to resume."""
    latest_by_writer = {commit.load.writer: commit for commit in commits}
    return {
        commit.name
        for commit in (*_active_commits(commits), *latest_by_writer.values())
    }


def _active_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return the commits that have not been superseded."""
    active: list[_Commit] = []
    for commit in commits:
        active = [*(older for older in active if older.sequence < commit.first), commit]
    return active
