"""Test that publishing is atomic and never deletes previously committed data files."""

from pathlib import Path
from unittest import mock

import pytest

from tests.builders import parse_date, stopped_at_release
from tests.compare import assert_same_rows
from tripledger import Warehouse
from tripledger.sources.readers import create_inline_table
from tripledger.sources.scratch import get_checkpoint_dir
from tripledger.sources.warehouse import MAX_FOLDERS

MONDAY = parse_date("2024-01-01")
TUESDAY = parse_date("2024-01-02")


@pytest.fixture
def rows(spark):
    return lambda *values: create_inline_table(spark, values, "day date, id int")


def test_uncommitted_release_is_invisible_to_readers(spark, warehouse, rows):
    warehouse.publish("a", rows((MONDAY, 1)))
    with stopped_at_release(1), warehouse.release() as release:
        release.replace("a", release.read("a").selectExpr("day", "id + 1 AS id"))
        release.replace("b", rows())
        release.marks["step"] = 1
        assert_same_rows(release.read("a"), [(MONDAY, 2)])

    for reader in (warehouse, Warehouse(spark, warehouse.root)):
        assert_same_rows(reader.read("a"), [(MONDAY, 1)])
        assert "b" not in reader and not reader.marks


def test_upsert_rewrites_only_partitions_with_outdated_rows(warehouse, rows):
    warehouse.publish("t", rows((MONDAY, 1), (TUESDAY, 2), (None, 3), (None, 4)), "day")
    non_null_partitions = [
        path for path in warehouse.folders("t") if "day=2024" in path
    ]
    with warehouse.release() as release:
        release.upsert("t", rows((TUESDAY, 3)), ["id"], "day", outdated=rows((None, 3)))

    assert_same_rows(
        warehouse.read("t"), [(MONDAY, 1), (TUESDAY, 2), (TUESDAY, 3), (None, 4)]
    )
    assert_same_rows(warehouse.read("t", [TUESDAY]), [(TUESDAY, 2), (TUESDAY, 3)])
    assert len(non_null_partitions) == 2 and set(non_null_partitions) < set(
        warehouse.folders("t")
    )


def test_append_allows_new_columns_but_rejects_type_or_partitioning_changes(
    warehouse, rows
):
    warehouse.publish("t", rows((MONDAY, 1)))
    with warehouse.release() as release:
        release.append("t", rows((TUESDAY, 2)).selectExpr("'new' AS note", "id"))
        with pytest.raises(ValueError, match="t.id is int"):
            release.append("t", rows().selectExpr("string(id) AS id"))
        with pytest.raises(ValueError, match="partitioned"):
            release.append("t", rows(), "day")
    assert_same_rows(warehouse.read("t"), [(MONDAY, 1, None), (None, 2, "new")])


@pytest.mark.parametrize("partition_by", ["day", None])
def test_repeated_appends_trigger_compaction(warehouse, rows, partition_by):
    with warehouse.release() as release:
        for row_id in range(MAX_FOLDERS + 2):
            release.append("t", rows((None, row_id)), partition_by)
    assert len(warehouse.folders("t")) == 2
    assert_same_rows(
        warehouse.read("t"), [(None, row_id) for row_id in range(MAX_FOLDERS + 2)]
    )


def test_concurrent_write_fails_instead_of_overwriting_earlier_commit(
    spark, warehouse, rows
):
    with pytest.raises(FileExistsError), warehouse.release() as release:
        release.replace("slow", rows())
        Warehouse(spark, warehouse.root).publish("fast", rows())
    warehouse.publish("retried", rows())
    assert "fast" in warehouse and "slow" not in warehouse


def test_replaced_folders_are_kept_but_staged_rows_are_removed(warehouse, rows):
    previous_df = warehouse.publish("t", rows((MONDAY, 1)))
    with warehouse.release() as release:
        staged_df = release.stage(rows((TUESDAY, 2)))
        release.replace("t", staged_df)

    assert_same_rows(previous_df, [(MONDAY, 1)])
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in staged_df.inputFiles()
    )


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="no table absent"):
        warehouse.read("absent")


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
