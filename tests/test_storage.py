"""Tests for folders, warehouse tables, keyed tables and the shared checkpoint directory."""

import os
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from skycurves import session
from skycurves.scaling.frames import materialize
from skycurves.sources import archive, keyed
from skycurves.sources.folders import Folder
from skycurves.sources.warehouse import Warehouse
from tests.faults import stopped_before
from tests.tables import assert_rows

ZONED_SCHEMA = "id long, zone long, ra double"


def test_failed_write_leaves_no_output(spark, tmp_path):
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('broken'), id) AS id"
    )
    with pytest.raises(SparkRuntimeException):
        Folder.at(spark, f"{tmp_path}/out").publish(failing_df)
    assert not (tmp_path / "out").exists()


def test_publish_does_not_overwrite_existing_output(spark, tmp_path):
    folder = Folder.at(spark, f"{tmp_path}/out [1]")
    folder.publish(spark.range(1))
    with pytest.raises(FileExistsError):
        folder.publish(spark.range(5))
    assert_rows(folder.read("id long"), [(0,)])
    assert os.listdir(tmp_path) == ["out [1]"]


def test_folder_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError):
        Folder.at(spark, str(tmp_path)) / "rc00/../../elsewhere"


def test_save_overwrites_table_unless_interrupted(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.save("stars", spark.createDataFrame([(1, 10, 0.5)], ZONED_SCHEMA))
    warehouse.save("stars", spark.createDataFrame([(2, 9000, 0.5)], ZONED_SCHEMA))
    with stopped_before("stars"):
        warehouse.save("stars", spark.createDataFrame([(3, 10, 0.5)], ZONED_SCHEMA))
    assert_rows(warehouse.load("stars"), [(2, 9000, 0.5)])


def test_unregistered_table_is_discovered_in_warehouse_directory(spark, tmp_path):
    rows = [(1, -1, 0.5), (2, 3699, 1.5), (3, 3700, 2.5), (4, 3701, 3.5)]
    Warehouse(spark, f"{tmp_path}/it's here").save(
        "stars", spark.createDataFrame(rows, ZONED_SCHEMA)
    )
    new_warehouse = Warehouse(spark, f"{tmp_path}/it's here", database="fresh")
    assert_rows(new_warehouse.load("stars"), rows)
    assert_rows(new_warehouse.load("stars", (3699, 3701)), rows[1:3])
    assert spark.sql(f"SELECT * FROM {new_warehouse.sql_name('stars')}").count() == 4
    with pytest.raises(LookupError):
        new_warehouse.load("planets")


def test_save_does_not_overwrite_managed_table(spark, tmp_path):
    spark.sql("CREATE DATABASE shared")
    spark.range(2).write.saveAsTable("shared.stars")
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path), database="shared").save("stars", spark.range(5))
    assert spark.table("shared.stars").count() == 2


def test_upsert_merges_by_key_across_compacted_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "COMBINED_AT_ONCE", 2)
    schema = "id long, value string"
    table = keyed.KeyedTable(spark, str(tmp_path), schema, ["id"])
    assert table.read().isEmpty()
    for rows in (
        [(1, "a"), (2, "b")],
        [(2, None)],
        [],
        [(3, "x"), (1, "d")],
        [(3, "c")],
    ):
        table.upsert(spark.createDataFrame(rows, schema))
    table.upsert(spark.createDataFrame([(9, "repeated merge")], schema), version=3)
    assert_rows(table.read(), [(1, "d"), (2, None), (3, "c")])
    assert_rows(table.read(version=0), [(1, "a"), (2, "b")])
    assert_rows(table.read(version=2), [(1, "a"), (2, None)])
    assert_rows(
        table.read(version_column="merge").drop("value"), [(1, 3), (2, 1), (3, 4)]
    )
    assert_rows(table.lookup(spark.range(2, 9)), [(2, None), (3, "c")])


def test_input_tables_can_be_queried_by_name(spark, awkward):
    archive.register_views(spark, awkward)
    assert_rows(spark.sql("SELECT count(*) FROM matchfiles"), [(8,)])


def test_unsigned_input_columns_are_widened_on_read(spark, tmp_path):
    columns = {
        "expid": pa.array([2**32 - 1], "uint32"),
        "catflags": pa.array([65535], "uint16"),
    }
    pq.write_table(pa.table(columns), tmp_path / "sourcedata.parquet")
    sources_df = archive.read_table(spark, str(tmp_path), archive.SOURCES)
    assert_rows(sources_df.select(*columns), [(2**32 - 1, 65535)])


def test_checkpoints_are_written_to_configured_directory(spark):
    folder = Folder.at(spark, session.get_shared_folder(spark))
    names_before = set(folder.names())
    df = materialize(spark.range(3))
    assert set(folder.names()) - names_before and df.count() == 3
    assert folder.parent.path.endswith(spark.conf.get(session.CHECKPOINT_DIR))


def test_checkpoint_directory_defaults_to_warehouse_if_shared_by_executors():
    def resolve_checkpoint_dir(master: str, warehouse_dir: str) -> str:
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        conf = {session.WAREHOUSE_DIR: warehouse_dir}
        return session.get_shared_folder(
            SimpleNamespace(sparkContext=context, conf=conf)
        )

    assert (
        resolve_checkpoint_dir("yarn", "hdfs:///tables") == "hdfs:///tables/checkpoints"
    )
    assert (
        resolve_checkpoint_dir("local[2]", "file:/tables") == "file:/tables/checkpoints"
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR):
        resolve_checkpoint_dir("yarn", "file:/tables")
