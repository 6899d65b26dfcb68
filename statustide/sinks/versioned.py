"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot be updated in place, so each commit is written to its own directory and becomes visible
only once its commit marker exists. An interrupted commit leaves the previous version readable, and commits
are idempotent by version number. Concurrent writers are not supported.

Each directory name encodes its version and base version, so the listing serves as the table's manifest. To keep it
short, recent directories are compacted once their total size reaches a multiple of the largest one. Both the
directory count and write amplification grow only logarithmically with the number of commits.
"""

import re
from collections import deque
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statustide import files
from statustide.operators.joins import join_null_safe
from statustide.operators.ranking import first_per_key

FOLDERS_PER_MERGE = 8
REWRITES_BEFORE_REMOVAL = 2

_NO_VERSION = -1
_COMMIT_MARKER = "_COMMITTED"
_VERSION_FOLDER_PATTERN = re.compile(
    rf"(?P<path>.*/(?P<number>\d+)-(?:snapshot|after(?P<base>\d+))-\w+)/{_COMMIT_MARKER}"
)


class _Version(NamedTuple):
    """A directory holding the changes from version ``base`` (exclusive) to ``number`` (inclusive)."""

    number: int
    base: int
    path: str


class VersionedTable:
    """A versioned table that supports full overwrites and appends.

    The current and previous versions are always readable; older versions are readable until they are compacted.
    """

    _merge_growth = 4

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._own: dict[_Version, files.ManagedDirectory] = {}
        self._superseded: deque[list[files.ManagedDirectory]] = deque()

    @property
    def version(self) -> int:
        """The latest committed version number, or -1 if there are no commits."""
        return max((version.number for version in self._list()), default=_NO_VERSION)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of``, defaulting to the latest."""
        return self._resolve(self._chain(as_of))

    def read_added_since(self, version_number: int) -> DataFrame:
        """Read the rows added by commits after ``version_number``."""
        return self._scan(
            [version.path for version in self._chain(since=version_number)]
        )

    def outdated_folders(self) -> list[str]:
        """List directories not needed by the last two versions. A writer only cleans up directories it created."""
        retained = {*self._chain(), *self._chain(self.version - 1)}
        return [version.path for version in self._list() if version not in retained]

    def replace(self, rows: DataFrame, version_number: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(rows, version_number, is_snapshot=True)

    def add(self, rows: DataFrame, version_number: int | None = None) -> None:
        """Commit ``rows`` as an incremental write, occasionally compacting recent commits."""
        self._commit(rows, version_number, is_snapshot=False)

    def add_and_forget(
        self, rows: DataFrame, version_number: int, retention_filter: Column
    ) -> None:
        """Add ``rows`` matching ``retention_filter``; purge non-matching rows once they make up half the table."""
        if self.version != _NO_VERSION:
            existing = self.read(version_number - 1)
            retained_count, total_count = existing.agg(
                F.count_if(retention_filter), F.count("*")
            ).first()
            if 2 * retained_count <= total_count:
                self.replace(
                    existing.unionByName(rows).where(retention_filter), version_number
                )
                return
        self.add(rows.where(retention_filter), version_number)

    def _list(self) -> list[_Version]:
        markers = files.glob(self.spark, f"{self.path}/*/{_COMMIT_MARKER}")
        if not all(
            matches := [_VERSION_FOLDER_PATTERN.fullmatch(marker) for marker in markers]
        ):
            raise ValueError(
                f"{self.path} holds folders of another layout; start the job in a new directory"
            )
        return [
            _Version(
                int(match["number"]), int(match["base"] or _NO_VERSION), match["path"]
            )
            for match in matches
        ]

    def _chain(
        self, as_of: int | None = None, since: int = _NO_VERSION
    ) -> list[_Version]:
        """Return the shortest chain of directories from version ``since`` to version ``as_of``, oldest first."""
        versions = self._list()
        version_numbers = {
            _NO_VERSION,
            *(number for version in versions for number in version[:2]),
        }
        current = max(
            number
            for number in version_numbers
            if as_of is None or number <= max(as_of, _NO_VERSION)
        )
        start = max(number for number in version_numbers if number <= since)
        chain = []
        while current > start:
            candidates = [
                version
                for version in versions
                if version.number == current and version.base >= start
            ]
            if not candidates:
                raise FileNotFoundError(
                    f"change {current} of {self.path} is no longer stored on its own"
                )
            chain.append(min(candidates))
            current = chain[-1].base
        return chain[::-1]

    def _scan(self, paths: Sequence[str], **options: str) -> DataFrame:
        if self.schema is None and not paths:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        rows = reader.options(**options).parquet(*paths)
        # limit(0) marks the relation as empty, so the optimizer can prune it from joins.
        return rows if paths else rows.limit(0)

    def _combine(self, versions: list[_Version]) -> DataFrame:
        """Merge ``versions`` into the rows of a single equivalent commit."""
        return self._scan([version.path for version in versions])

    def _resolve(self, versions: list[_Version]) -> DataFrame:
        return self._combine(versions)

    def _commit(
        self, rows: DataFrame, version_number: int | None, is_snapshot: bool
    ) -> None:
        chain = self._chain()
        latest = chain[-1].number if chain else _NO_VERSION
        if version_number is not None and version_number <= latest:
            # Streaming state is only updated when the batch is evaluated, so a replayed batch must still run.
            rows.write.format("noop").mode("append").save()
            return
        self._write(
            rows,
            latest + 1 if version_number is None else version_number,
            _NO_VERSION if is_snapshot else latest,
        )
        if not is_snapshot and len(chain) >= FOLDERS_PER_MERGE:
            self._merge_recent(chain)

    def _merge_recent(self, chain: list[_Version]) -> None:
        sizes = [files.usage(self.spark, version.path).size for version in chain]
        for start in range(len(chain) - FOLDERS_PER_MERGE + 1):
            if sum(sizes[start:]) >= self._merge_growth * max(sizes[start:]):
                rows = self._combine(chain[start:]) if start else self._resolve(chain)
                self._write(rows, chain[-1].number, chain[start].base)
                return

    def _write(self, rows: DataFrame, version_number: int, base: int) -> None:
        kind = "snapshot" if base == _NO_VERSION else f"after{base}"
        directory = files.ManagedDirectory(
            self.spark, self.path, f"{version_number:012d}-{kind}"
        )
        self._write_files(rows, directory.path)
        files.touch(self.spark, f"{directory.path}/{_COMMIT_MARKER}")
        self.schema = self.schema or rows.schema
        # Retain superseded directories for a few more rewrites, since readers may still be using them.
        if superseded := [
            version for version in self._own if base < version.number <= version_number
        ]:
            self._superseded.append([self._own.pop(version) for version in superseded])
        self._own[_Version(version_number, base, directory.path)] = directory
        if len(self._superseded) > REWRITES_BEFORE_REMOVAL:
            for expired_dir in self._superseded.popleft():
                expired_dir.remove()

    def _write_files(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)


class KeyedTable(VersionedTable):
    """A versioned table with one row per key, where added rows are upserted.

    Keys must be unique within a commit. A row matching the ``deleted`` condition is a tombstone for its key.
    The table is fully rewritten only once the changes since its snapshot are as large as that snapshot.
    """

    _merge_growth = 2

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        deleted: Column | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys, self.deleted = keys, deleted

    def _combine(self, versions: list[_Version]) -> DataFrame:
        rows = self._scan([version.path for version in versions[:1]])
        if len(versions) > 1:
            changes = self._scan([version.path for version in versions[1:]])
            latest_changes = changes if len(versions) == 2 else self._newest(changes)
            rows = join_null_safe(
                rows, changes.select(*self.keys), self.keys, "anti"
            ).unionByName(latest_changes)
        return rows

    def _resolve(self, versions: list[_Version]) -> DataFrame:
        rows = self._combine(versions)
        return rows if self.deleted is None else rows.where(~self.deleted)

    def _newest(self, changes: DataFrame) -> DataFrame:
        # Directory names start with the zero-padded version number, so the path that sorts last has the latest row.
        with_file_path = changes.withColumn("_file", F.col("_metadata.file_path"))
        return first_per_key(with_file_path, self.keys, [F.desc("_file")]).drop("_file")


class PartitionedTable(VersionedTable):
    """A versioned table with dynamic partition overwrite: added rows replace the partitions they belong to."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str],
        schema: StructType | str | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.partition_by = partition_by

    def _write_files(self, rows: DataFrame, path: str) -> None:
        rows.write.partitionBy(*self.partition_by).parquet(path)

    def _combine(self, versions: list[_Version]) -> DataFrame:
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        overwritten: set[str] = set()
        dfs = []
        for version in reversed(versions):
            directories = files.glob(self.spark, f"{version.path}/{pattern}")
            partitions = {
                directory.removeprefix(version.path) for directory in directories
            }
            if active_paths := [
                version.path + partition
                for partition in sorted(partitions - overwritten)
            ]:
                dfs.append(self._scan(active_paths, basePath=version.path))
            overwritten |= partitions
        return reduce(DataFrame.unionByName, dfs) if dfs else self._scan([])
