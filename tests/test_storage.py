"""Tests for table storage, catalog registration and scratch space."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chatterlake.session import default_settings
from chatterlake.sources import table as table_module
from chatterlake.sources.scratch import (
    LoopCheckpointer,
    materialize,
    materialized,
    new_scratch_folder,
)
from chatterlake.sources.table import Table
from chatterlake.sources.warehouse import GOLD, TableSpec, Warehouse
from tests.building import table, values

SAMPLE_TABLE = TableSpec(GOLD, "things", key=("k",))


@pytest.fixture
def rows(spark):
    return lambda *pairs: table(spark, "k int, v string", pairs)


@pytest.fixture
def things(spark, tmp_path, rows) -> Table:
    sample_table = Table(spark, str(tmp_path / "things"), ["k"])
    sample_table.replace(rows((None, "old"), (1, "old"), (2, "old")))
    return sample_table


def list_table_files(target_table: Table) -> set[Path]:
    return set(Path(target_table.location).rglob("*"))


def test_upsert_updates_inserts_and_deletes_keys(spark, things, rows):
    things.upsert(
        rows((None, "new"), (3, "a"), (3, "b"), (4, "new")),
        deleted_keys=rows((1, ""), (3, "")),
    )
    things.upsert(rows((1, "back")), deleted_keys=rows((4, "")))
    expected = [(None, "new"), (1, "back"), (2, "old"), (3, "a"), (3, "b")]
    assert values(things.read()) == expected
    assert values(Table(spark, things.location, ["k"]).read()) == expected
    assert values(spark.sql(things.query())) == expected


def test_upsert_writes_only_incoming_rows_and_preserves_existing_files(
    spark, things, rows
):
    files_before = list_table_files(things)
    before_df = things.read()
    things.upsert(rows((1, "new")))
    new_files = [
        str(path)
        for path in list_table_files(things) - files_before
        if path.suffix == ".parquet"
    ]
    assert values(spark.read.parquet(*new_files), "k") == [(1,)]
    assert files_before < list_table_files(things)
    assert values(before_df, "v") == [("old",)] * 3


@pytest.mark.parametrize("write", [Table.replace, Table.upsert, Table.insert_missing])
def test_failed_write_leaves_table_unchanged(spark, things, rows, write):
    failing_df = spark.range(10, 20).selectExpr(
        "int(id) AS k", "IF(id = 19, raise_error('stopped'), 'x') AS v"
    )
    rows_before = values(things.read())
    with pytest.raises(PySparkException):
        write(things, failing_df)
    assert values(things.read()) == rows_before
    write(things, rows((9, "new")))
    assert (9, "new") in values(things.read())


def test_directory_without_success_marker_is_ignored(things, rows):
    rows((1, "half written")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{things.location}/000000002-snapshot")
    things.upsert(rows((2, "new")))
    assert values(things.read()) == [(None, "old"), (1, "old"), (2, "new")]


def test_append_preserves_earlier_changes_and_reinserts_deleted_key(things, rows):
    things.upsert(rows((2, "new")), deleted_keys=rows((1, "")))
    things.append(rows((1, "back")))
    version = things.version()
    things.append(rows((3, "new")))
    assert values(things.read()) == [(None, "old"), (1, "back"), (2, "new"), (3, "new")]
    assert things.version() == version


def test_insert_missing_is_noop_for_existing_keys(things, rows):
    assert things.insert_missing(rows((1, "new"), (5, "new"))) == 1
    files_before = list_table_files(things)
    assert things.insert_missing(rows((1, "newer"), (5, "newer"))) == 0
    assert list_table_files(things) == files_before
    assert values(things.read()) == [(None, "old"), (1, "old"), (2, "old"), (5, "new")]


def test_append_does_not_commit_temporary_files_from_killed_append(things, rows):
    rows((5, "new")).write.parquet(
        f"{things.snapshot_folder()}/_temporary/0/task_202401010000_0001_m_000000"
    )
    things.insert_missing(rows((5, "new")))
    assert values(things.read()).count((5, "new")) == 1


def test_deleted_key_can_be_reinserted(things, rows):
    things.upsert(rows(), deleted_keys=rows((1, "")))
    assert things.insert_missing(rows((1, "back"))) == 1
    assert (1, "back") in values(things.read())


def test_adding_back_dropped_column_does_not_restore_old_values(things, rows):
    things.upsert(rows((1, "x")).select("k", F.lit(7).alias("size")))
    assert values(things.read()) == [(None, None), (1, 7), (2, None)]
    things.upsert(rows((2, "again")))
    assert values(things.read()) == [(None, None), (1, None), (2, "again")]


def test_accumulated_change_sets_are_compacted_into_snapshot(things, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_CHANGE_SETS", 2)
    things.upsert(rows((1, "a")))
    assert things.expired() == []
    things.upsert(rows((2, "b")))
    assert not things.has_changes()
    assert len(things.expired()) == 3
    assert values(things.read()) == [(None, "old"), (1, "a"), (2, "b")]


def test_namespaces_are_suffixed_outside_production(spark, tmp_path):
    assert Warehouse(spark, str(tmp_path)).namespace(GOLD) == "gold"
    assert Warehouse(spark, str(tmp_path), "dev").namespace(GOLD) == "gold_dev"
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), "../elsewhere")


def test_publish_syncs_catalog_after_replace_and_upsert(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path / "it's a house"), "follow")
    warehouse.create_namespaces()
    sample_table = warehouse.table(SAMPLE_TABLE)
    for write, df in [
        (sample_table.replace, rows((1, "a"))),
        (sample_table.replace, rows((2, "b"))),
        (sample_table.upsert, rows((3, "c"))),
        (sample_table.upsert, rows((4, "d")).drop("v")),
        (sample_table.replace, rows((5, "e"))),
    ]:
        write(df)
        warehouse.publish(SAMPLE_TABLE)
        assert values(spark.table("gold_follow.things")) == values(sample_table.read())


def test_publish_syncs_catalog_with_new_partitions_and_snapshot(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path), "parts")
    spec = TableSpec(GOLD, "things", ("k",), partition_by=("v",))
    warehouse.create_namespaces()
    partitioned_table = warehouse.table(spec)
    for write, df in [
        (partitioned_table.replace, rows((1, "a"))),
        (partitioned_table.insert_missing, rows((2, "a"), (3, "b"))),
        (partitioned_table.replace, rows((4, "a"))),
    ]:
        write(df)
        warehouse.publish(spec)
        assert values(spark.table("gold_parts.things")) == values(
            partitioned_table.read()
        )


def test_publish_does_not_overwrite_managed_table_with_same_name(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path), "managed")
    spark.sql("CREATE DATABASE gold_managed")
    rows((1, "precious")).write.saveAsTable("gold_managed.things")
    warehouse.table(SAMPLE_TABLE).replace(rows((2, "other")))
    with pytest.raises(RuntimeError, match="managed"):
        warehouse.publish(SAMPLE_TABLE)
    assert values(spark.table("gold_managed.things")) == [(1, "precious")]


def test_scratch_space_uses_session_checkpoint_dir(configure, tmp_path, rows):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert all(
        str(tmp_path) in file for file in materialize(rows((1, "a"))).inputFiles()
    )


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(mock_spark)


def test_materialized_deletes_scratch_dir_on_exit(rows):
    with materialized(rows((1, "a"))) as df:
        scratch_dir = Path(urlparse(df.inputFiles()[0]).path).parent
        assert scratch_dir.exists()
    assert not scratch_dir.exists()
    assert scratch_dir.parent.exists()


def test_loop_checkpointer_retains_only_latest_checkpoint(rows):
    checkpointer = LoopCheckpointer()
    first_df = checkpointer.materialize(rows((1, "a")))
    first_checkpoint_dir = Path(urlparse(first_df.inputFiles()[0]).path).parent
    second_df, metrics = checkpointer.materialize_measuring(
        first_df.withColumn("k", F.col("k") + 1), F.sum("k").alias("sum")
    )
    assert not first_checkpoint_dir.exists()
    assert (values(second_df), metrics) == ([(2, "a")], {"sum": 2})


def test_default_settings_do_not_override_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_empty_upserts_write_no_files(things, rows):
    files_before = list_table_files(things)
    for _ in range(20):
        things.upsert(rows())
    assert list_table_files(things) == files_before


def test_small_change_sets_are_compacted_without_rewriting_snapshot(
    spark, things, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_CHANGE_SETS", 2)
    things.replace(
        spark.range(20_000).selectExpr("int(id) AS k", "md5(string(id)) AS v")
    )
    snapshot_dir = things.snapshot_folder()
    things.upsert(rows((0, "a"), (2, "a")), deleted_keys=rows((1, "")))
    things.upsert(rows((2, "b")))
    things.upsert(rows((3, "c")))
    assert things.snapshot_folder() == snapshot_dir
    assert len({Path(file).parent for file in things.read().inputFiles()}) == 2
    for df in (Table(spark, things.location, ["k"]).read(), spark.sql(things.query())):
        assert values(df.filter("k < 4")) == [(0, "a"), (2, "b"), (3, "c")]
    assert len(things.expired()) == 5 and snapshot_dir not in things.expired()
