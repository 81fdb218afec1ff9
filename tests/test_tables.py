"""Tests that table loads are idempotent and commits are atomic."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    raise_error,
    timestamp_seconds,
    unix_seconds,
    when,
)

from featuretide.operators import joins
from featuretide.sources.folders import Folder
from featuretide.sources.tables import AppendTable, KeyedTable, Load, SnapshotTable
from featuretide.sources.unseen import DeduplicatedTable, prune_stored_rows
from tests.support.results import multiset, rows_of
from tests.support.rows import to_utc

SCHEMA = "key bigint, total bigint"


def make_unit_totals(spark, keys):
    return spark.range(0, keys, 1, 1).select(
        col("id").alias("key"), expr("1L AS total")
    )


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def test_new_table_is_empty(spark, output):
    table = AppendTable(spark, output, SCHEMA)
    assert not table.exists()
    assert table.read().columns == ["key", "total"]
    assert table.read().isEmpty()


def test_append_is_idempotent_per_load(spark, output):
    for load in (Load("a", 0), Load("a", 1), Load("a", 0), Load("a", 1), Load("b", 0)):
        AppendTable(spark, output, SCHEMA).append(make_unit_totals(spark, 1), load)
    assert rows_of(spark.read.parquet(output), "key", "total") == multiset(
        *[(0, 1)] * 3
    )


def test_failed_write_leaves_table_unchanged(spark, output):
    table = AppendTable(spark, output, SCHEMA)
    table.append(make_unit_totals(spark, 1), Load("a", 0))
    total = when(col("id") < 3, col("id")).otherwise(raise_error("made-up failure"))
    failing_df = spark.range(0, 4, 1, 4).select(
        col("id").alias("key"), total.alias("total")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        table.append(failing_df, Load("a", 1))
    assert table.last_load("a") == 0
    assert rows_of(table.read()) == multiset((0, 1))


def test_replace_retains_snapshot_from_earlier_run(spark, output):
    SnapshotTable(spark, output, SCHEMA).replace(make_unit_totals(spark, 5))
    table = SnapshotTable(spark, output, SCHEMA)
    (earlier_run_dir,) = table.live_folders()
    for num_keys in (4, 3, 2, 1):
        table.replace(make_unit_totals(spark, num_keys))
    assert rows_of(table.read()) == multiset((0, 1))
    first_dir, previous_dir = table.superseded()
    assert first_dir == earlier_run_dir
    assert spark.read.parquet(previous_dir).count() == 2


def test_compaction_preserves_totals_and_skips_large_base_commit(spark, output):
    table = KeyedTable(spark, output, SCHEMA, add_up, fold_after=3)
    table.upsert(make_unit_totals(spark, 50_000), Load("a", 0))
    (base_dir,) = table.live_folders()
    for load_number in (1, 2, 3, 3, 4, 5):
        table.upsert(make_unit_totals(spark, 2), Load("a", load_number))
        assert table.live_folders()[0] == base_dir
        assert len(table.live_folders()) <= 3
    assert rows_of(table.read().groupBy("total").count()) == multiset(
        (6, 2), (1, 49_998)
    )


def test_compaction_includes_base_commit_once_deltas_are_larger(spark, output):
    table = KeyedTable(spark, output, SCHEMA, add_up, fold_after=3)
    for _ in range(4):
        table.upsert(make_unit_totals(spark, 2))
    assert len(table.live_folders()) == 1
    assert rows_of(table.read()) == multiset((0, 4), (1, 4))


def test_retention_keeps_commit_needed_to_resume_writer(spark, output):
    table = SnapshotTable(spark, output, SCHEMA)
    table.replace(make_unit_totals(spark, 1), Load("a", 5))
    (resume_commit_dir,) = table.live_folders()
    for load_number in range(3):
        table.replace(make_unit_totals(spark, 1), Load("b", load_number))
    assert table.last_load("a") == 5
    assert resume_commit_dir not in table.superseded()


def test_table_path_supports_spaces_and_commas(spark, output):
    table = AppendTable(spark, str(Path(output) / "a, b"), SCHEMA)
    table.append(make_unit_totals(spark, 1), Load("a", 7))
    assert table.last_load("a") == 7


@pytest.mark.parametrize("days", [2, 70, 150])
def test_append_deduplicates_regardless_of_date_range(spark, output, days):
    schema = "name string, time timestamp"
    table = DeduplicatedTable(spark, output, schema, ("name", "time"), "time")
    initial_rows = [
        (None, to_utc("23:59:59") + timedelta(days=day)) for day in range(days)
    ]
    new_row = ("", to_utc("23:59:59"))
    table.append(spark.createDataFrame(initial_rows * 2, schema))
    table.append(spark.createDataFrame([*initial_rows, new_row], schema))
    assert rows_of(table.read()) == multiset(*initial_rows, new_row)


def test_empty_append_creates_no_commit(spark, output):
    table = AppendTable(spark, output, SCHEMA)
    for load_number, num_keys in enumerate([0, 2, 0, 0, 1, 0]):
        table.append(make_unit_totals(spark, num_keys), Load("a", load_number))
    assert len(list(Path(output).glob("commit=*"))) == 2
    assert rows_of(table.last_appended()) == multiset((0, 1))


def test_replace_with_identical_rows_adds_no_snapshot(spark, output):
    for rows in ([(1, None)], [(1, None)], [(None, 1)]):
        table = SnapshotTable(spark, output, SCHEMA)
        table.replace(spark.createDataFrame(rows, SCHEMA))
        assert rows_of(table.read()) == multiset(*rows)
    assert len(table.superseded()) == 1


def test_append_does_not_list_or_read_old_commits(spark, output, monkeypatch):
    def make_batch(*seconds):
        seconds_df = spark.range(0, 9, 1, 1).filter(col("id").isin(*seconds))
        return seconds_df.select(timestamp_seconds("id").alias("time"))

    table = DeduplicatedTable(spark, output, "time timestamp", ("time",), "time")
    for second in range(3):
        table.append(make_batch(second))
    # Corrupt the oldest commit so that any attempt to read it fails.
    for file in Path(output).glob("commit=00000000-*/*/*.parquet"):
        file.write_text("unreadable")
    listed_paths, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_paths.append(folder.path) or list_names(folder),
    )

    table.append(make_batch(0, 1, 2, 3))
    assert output not in listed_paths
    assert rows_of(table.last_appended().select(unix_seconds("time"))) == multiset((3,))


def test_sparse_batch_prunes_stored_rows_within_a_day(spark, monkeypatch):
    stored_df = spark.range(86_400).select("id", timestamp_seconds("id").alias("time"))
    batch_df = stored_df.filter(col("id").isin(5, 40_000, 86_000, 86_009))
    assert rows_of(prune_stored_rows(stored_df, batch_df, ["id"], "time")) == rows_of(
        batch_df
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    assert prune_stored_rows(stored_df, batch_df, ["id"], "time").count() == 12
