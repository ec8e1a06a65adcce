"""Tests for versioned tables and batch logs."""

from pathlib import Path

import pytest

from ledgerloom.sources import versioned
from ledgerloom.sources.batch_log import Batch, BatchLog
from ledgerloom.sources.versioned import VersionedTable
from tests.builders import make_df
from tests.comparison import collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "k int, v bigint", list(rows))


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame that causes a task failure after some rows have been written."""
    return spark.range(0, 4, 1, 4).selectExpr(
        "int(id) k", "IF(id < 3, id, raise_error('no')) v"
    )


def test_upsert_keeps_latest_row_per_key_including_null_key(spark, folder, pairs):
    table = VersionedTable(spark, folder).create(
        pairs((1, 1), (2, 2), (None, 3)), ["k"]
    )
    table.upsert(pairs((2, 20), (None, 30), (4, 40)))
    table.upsert(pairs((4, 400)))
    assert collect_sorted_rows(VersionedTable(spark, folder).read()) == [
        (None, 30),
        (1, 1),
        (2, 20),
        (4, 400),
    ]
    assert table.highest("v") == 400


def test_reads_have_snapshot_isolation(spark, folder, pairs):
    table = VersionedTable(spark, folder).create(pairs((1, 1)), ["k"])
    snapshot_df = table.read()
    table.replace(pairs((2, 2)))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, 1)],
        [(2, 2)],
    )


def test_create_and_batch_writes_are_idempotent(spark, folder, pairs):
    VersionedTable(spark, folder).create(pairs((1, 1)), ["k"]).upsert(
        pairs((1, 2)), Batch("a", 5)
    )
    table = VersionedTable(spark, folder).create(pairs((9, 9)), ["k"])
    table.upsert(pairs((1, 3)), Batch("a", 5))
    table.replace(pairs((1, 4)), Batch("a", 4))
    assert (table.version(), collect_sorted_rows(table.read())) == (1, [(1, 2)])
    assert not table.has_applied(Batch("b", 0))


def test_failed_write_leaves_table_unchanged(spark, folder, pairs, failing_rows):
    table = VersionedTable(spark, folder).create(pairs((1, 7)), ["k"])
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.upsert(failing_rows, Batch("a"))
    assert collect_sorted_rows(table.read()) == [(1, 7)]
    assert not table.has_applied(Batch("a"))


def test_small_upserts_are_compacted_without_rewriting_large_base_file(
    spark, folder, pairs, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 3)
    base_df = spark.range(20_000).selectExpr("int(id) k", "xxhash64(id) v").coalesce(1)
    table = VersionedTable(spark, folder).create(base_df, ["k"])
    (base_file,) = table.read().inputFiles()
    for i in range(7):
        table.upsert(pairs((0, i), (i + 1, -1)).coalesce(1))

    reopened = VersionedTable(spark, folder)
    files = reopened.read().inputFiles()
    assert reopened.version() == 7
    assert base_file in files and len({Path(file).parent for file in files}) <= 3
    assert collect_sorted_rows(reopened.read().filter("k < 8")) == [
        (0, 6),
        *((k, -1) for k in range(1, 8)),
    ]
    assert reopened.read().count() == 20_000


def test_compaction_preserves_rows_applied_batches_and_retired_folders(
    spark, folder, pairs
):
    table = VersionedTable(spark, folder).create(pairs((1, 1), (2, 2)), ["k"])
    table.upsert(pairs((2, 3)), Batch("a"))
    table.compact()
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 3)] and table.has_applied(
        Batch("a")
    )
    assert table.retired_folders(keep_versions=2) == []
    retired_paths = table.retired_folders(keep_versions=1)
    assert len(retired_paths) == 2 and all(
        Path(path).is_dir() for path in retired_paths
    )


def test_reading_missing_table_and_upserting_without_keys_raise(spark, folder, pairs):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, folder).read()
    keyless_table = VersionedTable(spark, folder).create(pairs().schema)
    assert keyless_table.read().isEmpty()
    with pytest.raises(ValueError, match="no keys"):
        keyless_table.upsert(pairs((1, 1)))


def test_batch_log_append_is_idempotent_and_atomic(spark, folder, pairs, failing_rows):
    log = BatchLog(spark, folder, "k int, v bigint")
    assert log.read().isEmpty()
    log.append(pairs((1, 1)), Batch("007", 0))
    log.append(pairs((2, 2)), Batch("007", 0))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        log.append(failing_rows, Batch("007", 1))
    assert collect_sorted_rows(BatchLog(spark, folder).read()) == [(1, 1, "007", 0)]


def test_batch_name_rejects_path_traversal():
    with pytest.raises(ValueError, match="batch name"):
        Batch("../elsewhere")
