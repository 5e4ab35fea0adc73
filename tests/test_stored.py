import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tablewatch.sources import UnknownTableError
from tablewatch.sources.filesystem import child_path
from tablewatch.sources.scratch import new_scratch_path
from tablewatch.sources.stored import StoredTable
from tests.support import inject_failure, create_df, rows_of


def test_read_raises_for_missing_table(warehouse):
    with pytest.raises(UnknownTableError):
        warehouse.table("t").read()


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(2))
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="made to fail"):
            write(inject_failure(spark.range(100, numPartitions=4), col("id") == 99))
    assert rows_of(table.read()) == [(0,), (1,)]


def test_reads_have_snapshot_isolation(spark, warehouse):
    table = warehouse.table("t")
    snapshot_df = table.replace(spark.range(2))
    table.replace(snapshot_df.select((col("id") + 10).alias("id")))
    assert (rows_of(snapshot_df), rows_of(table.read())) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )


def test_rewrite_fails_on_concurrent_modification(spark, warehouse):
    table = warehouse.table("t")
    concurrent_writer = warehouse.table("t")
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        table.rewrite(lambda df: concurrent_writer.append(spark.range(1, 2)))
    assert rows_of(table.read()) == [(0,), (1,)]


def test_append_retries_on_latest_version_after_commit_conflict(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("t")
    concurrent_writer = warehouse.table("t")
    stale_versions = [table.version()]
    concurrent_writer.append(spark.range(1))
    monkeypatch.setattr(
        table,
        "version",
        lambda: stale_versions.pop() if stale_versions else concurrent_writer.version(),
    )
    table.append(spark.range(1, 2))
    assert rows_of(table.read()) == [(0,), (1,)]


def test_initial_rows_are_read_in_place_and_persisted_on_first_append(spark, warehouse):
    table = warehouse.table("t", initial=spark.range(1))
    assert rows_of(table.read()) == [(0,)]
    assert not Path(table.path).exists()
    table.append(spark.range(1, 2))
    assert rows_of(warehouse.table("t").read()) == [(0,), (1,)]


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    table = warehouse.table("t")
    table.append(create_df(spark, "id int", (1,)))
    table.append(create_df(spark, "id int, note string", (2, "new")))
    with pytest.raises(TypeError):
        table.append(create_df(spark, "id string", ("3",)))
    assert rows_of(table.read()) == [(1, None), (2, "new")]


def test_replace_where_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("t", partition_by="concat('a b%/æ+', id div 10)")
    table.append(spark.range(30))
    original_files = set(table.read().inputFiles())
    table.replace_where(col("id") == 12, table.read().limit(0))
    assert len(original_files & set(table.read().inputFiles())) == 2
    table.replace_where(col("id") == 3, table.read().limit(0))
    assert len(original_files & set(table.read().inputFiles())) == 1
    assert rows_of(table.read()) == [
        (row_id,) for row_id in range(30) if row_id not in (3, 12)
    ]
    assert table.version().files.only(["a b%/æ+1"]).read(spark).count() == 9


def test_compaction_merges_files_and_preserves_rows_and_notes(
    spark, warehouse, configure
):
    configure({"spark.sql.files.minPartitionNum": "1"})
    table = warehouse.table("t")
    table.append(spark.range(6, numPartitions=6), notes={"batch": 4})
    table.compact()
    assert (
        table.read().count(),
        len(table.read().inputFiles()),
        table.version().notes,
    ) == (6, 1, {"batch": 4})


def test_copied_table_reads_from_new_location(spark, warehouse, tmp_path):
    warehouse.table("t").replace(spark.range(2))
    copied_df = StoredTable(
        spark, str(shutil.copytree(warehouse.path("t"), tmp_path / "copy"))
    ).read()
    assert rows_of(copied_df) == [(0,), (1,)]
    assert all("/copy/" in file for file in copied_df.inputFiles())


@pytest.mark.parametrize("name", ["", "..", "a/b", "a*", "{a,b}", "_hidden", "c:"])
def test_child_path_rejects_unsafe_names(name):
    with pytest.raises(ValueError):
        child_path("/lake", name)


def test_scratch_path_requires_and_uses_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "x")
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert new_scratch_path(cluster_session, "x").startswith(
        "hdfs:///shared/tablewatch/x-"
    )
