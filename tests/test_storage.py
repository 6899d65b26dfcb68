"""Tests for shared directories, intermediate tables and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from statustide import files
from statustide.operators.stored import open_stored, materialize, temporary_tables
from statustide.session import session_settings, get_unset_defaults
from statustide.sinks import versioned
from statustide.sinks.versioned import KeyedTable, PartitionedTable, VersionedTable
from tests.comparison import rows

SCHEMA = "value int, key string"


def mock_cluster_session(settings: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def entries(spark, *pairs):
    return spark.createDataFrame(list(pairs), SCHEMA).coalesce(1)


def test_work_path_uses_cluster_checkpoint_dir():
    spark = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert files.new_work_path(spark, "job").startswith("hdfs:///shared/job-")


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.get_checkpoint_root(mock_cluster_session({}))


def test_settings_are_restored_and_defaults_skip_explicit_config(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.sql.pivotMaxValues": "3"}
    with pytest.raises(KeyError), session_settings(spark, settings):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert get_unset_defaults(spark, settings) == {"spark.sql.pivotMaxValues": "3"}


def test_cleanup_deletes_only_intermediate_tables(spark, directory):
    with temporary_tables():
        persistent = materialize(spark.range(3), directory, total=F.sum("id"))
        first = materialize(persistent.rows, replacing=persistent)
        second = materialize(first.rows, replacing=first)
        assert not files.exists(spark, first.scratch.path)
        assert second.scratch.path.startswith(files.get_checkpoint_root(spark))
        assert second.rows.count() == 3
    assert not files.exists(spark, second.scratch.path)
    assert persistent.metrics == {"total": 3}
    assert open_stored(spark, directory).rows.count() == 3


def test_materialize_rejects_existing_path(spark, directory):
    materialize(spark.range(3), directory)
    with pytest.raises(Exception, match="already exists"):
        materialize(spark.range(1), directory)


def test_writes_are_idempotent_per_version(spark, directory):
    table = VersionedTable(spark, directory, SCHEMA)
    assert (table.version, rows(table.read())) == (-1, [])
    for version, value in [(0, 10), (1, 11), (1, 99)]:
        table.add(entries(spark, (value, "a")), version)
    assert rows(VersionedTable(spark, directory).read(), "value") == [(10,), (11,)]
    assert rows(table.read(as_of=0), "value") == [(10,)]
    assert rows(table.read_added_since(0), "value") == [(11,)]


def test_failed_commit_preserves_previous_version(spark, directory, monkeypatch):
    table = VersionedTable(spark, directory)
    table.replace(entries(spark, (1, "old")))
    with monkeypatch.context() as patch:
        patch.setattr(files, "touch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.replace(entries(spark, (2, "lost")))
    assert rows(table.read()) == [(1, "old")]
    table.replace(entries(spark, (3, "new")))
    assert rows(table.read()) == [(3, "new")]


def test_upserts_and_deletes_survive_compaction(spark, directory, monkeypatch):
    monkeypatch.setattr(versioned, "FOLDERS_PER_MERGE", 2)
    table = KeyedTable(spark, directory, ["key"], deleted=F.col("value") < 0)
    table.add(entries(spark, (0, "kept"), (0, "gone"), (0, None)))
    table.add(entries(spark, (-1, "gone")))
    for value in range(1, 9):
        table.add(entries(spark, (value, None)))
    assert rows(table.read()) == [(0, "kept"), (8, None)]
    assert not list(Path(directory).glob(f"{0:012d}-*"))


def test_compaction_bounds_directory_count_across_restart(
    spark, directory, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLDERS_PER_MERGE", 4)
    for versions in (range(25), range(25, 50)):
        table = VersionedTable(spark, directory, "id long")
        for version in versions:
            table.add(spark.range(version, version + 1, numPartitions=1), version)
    assert len(list(Path(directory).iterdir())) < 35
    assert len(list(Path(directory).iterdir())) - len(table.outdated_folders()) < 12
    assert rows(table.read()) == [(version,) for version in range(50)]
    assert (table.read(48).count(), rows(table.read_added_since(48))) == (49, [(49,)])


def test_small_upserts_never_rewrite_a_large_table(spark, directory, monkeypatch):
    monkeypatch.setattr(versioned, "FOLDERS_PER_MERGE", 3)
    table = KeyedTable(spark, directory, ["key"], deleted=F.col("value") < 0)
    table.add(spark.range(50_000).selectExpr("0 AS value", "STRING(id) AS key"))
    for key in range(8):
        table.add(entries(spark, (-1, str(key))))
    assert len(list(Path(directory).glob("*-snapshot-*"))) == 1
    assert table.read().count() == 50_000 - 8


def test_expired_rows_are_purged_once_they_are_half_the_table(spark, directory):
    table = VersionedTable(spark, directory, "id long")
    row_counts = []
    for version in range(5):
        table.add_and_forget(
            spark.range(version, version + 1), version, F.col("id") > version - 3
        )
        row_counts.append(table.read().count())
    assert row_counts == [1, 2, 3, 4, 3]


def test_writer_deletes_only_its_own_snapshots(spark, directory):
    VersionedTable(spark, directory).replace(entries(spark, (0, "from an earlier run")))
    table = VersionedTable(spark, directory)
    for value in range(1, 6):
        table.replace(entries(spark, (value, "own")))
    assert sorted(int(folder.name[:12]) for folder in Path(directory).iterdir()) == [
        0,
        3,
        4,
        5,
    ]


def test_add_overwrites_only_affected_partitions(spark, directory):
    table = PartitionedTable(spark, directory, ["key"])
    table.add(entries(spark, (1, "a"), (2, "a"), (3, "b")))
    table.add(entries(spark, (4, "a"), (5, "c")))
    assert rows(table.read()) == [(3, "b"), (4, "a"), (5, "c")]
