import threading
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lotline.session import run_concurrently, materialize, get_shared_folder
from lotline.warehouse import Warehouse, generate_scratch_schema_name
from tests.support import collect_sorted


def make_stub_session(master, checkpoint_dir=None):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=recorded_dirs.append,
        getCheckpointDir=lambda: "".join(recorded_dirs),
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(make_stub_session(master))


def test_checkpoint_dir_is_optional_in_local_mode():
    assert Path(get_shared_folder(make_stub_session("local[2]"))).is_dir()


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_sorted(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_concurrent_jobs_all_finish_before_failure_is_raised(spark):
    barrier = threading.Barrier(3, timeout=30)
    results = []

    def job(divisor):
        barrier.wait()
        results.append(1 / divisor)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, job, [0, 1, 2])
    assert sorted(results) == [0.5, 1.0]


def test_overwrite_replaces_rows_and_columns(spark, warehouse):
    warehouse.overwrite("numbers", spark.range(5).withColumn("stale", lit(1)), "Old.")
    warehouse.overwrite(
        "numbers", spark.range(2), "It's new \\ now.", {"quality": "gold"}
    )
    assert (
        collect_sorted(warehouse["numbers"])
        == collect_sorted(spark.read.parquet(warehouse.location("numbers")))
        == [(0,), (1,)]
    )
    assert (
        spark.catalog.getTable(warehouse.name("numbers")).description
        == "It's new \\ now."
    )
    assert warehouse.properties("numbers") == {"quality": "gold"}


def test_overwrite_is_atomic_and_preserves_reader_snapshot(spark, warehouse):
    snapshot_df = warehouse.overwrite("numbers", spark.range(2), "Numbers.")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.overwrite(
            "numbers", spark.range(9).selectExpr("8 div (8 - id) AS id"), "Numbers."
        )
    warehouse.overwrite(
        "numbers", warehouse["numbers"].selectExpr("id + 10 AS id"), "Numbers."
    )
    assert (collect_sorted(snapshot_df), collect_sorted(warehouse["numbers"])) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )


def test_append_evolves_schema_without_rewriting_existing_files(spark, warehouse):
    warehouse.append("log", spark.range(1), "A log.")
    original_files = set(warehouse["log"].inputFiles())
    warehouse.append("log", spark.range(1, 2).withColumn("note", lit("new")), "A log.")
    assert collect_sorted(warehouse["log"]) == [(0, None), (1, "new")]
    assert original_files < set(warehouse["log"].inputFiles())


def test_empty_catalog_recovers_partitions_from_disk(spark, warehouse):
    table_schema = StructType.fromDDL("id bigint, part int")
    warehouse.declare("parts", table_schema, "Parts.", partition_by=["part"])
    warehouse.put_partition("parts", spark.range(1), {"part": 7})
    reopened = Warehouse.open(
        spark, f"spark_catalog.{generate_scratch_schema_name()}", warehouse.root
    )
    reopened.declare("parts", table_schema, "Parts.", partition_by=["part"])
    assert collect_sorted(reopened["parts"]) == [(0, 7)]


def test_declare_rejects_partition_column_unsupported_by_metastore_filters(warehouse):
    with pytest.raises(ValueError, match="underscore"):
        warehouse.declare(
            "parts",
            StructType.fromDDL("id int, _part int"),
            "Parts.",
            partition_by=["_part"],
        )


def test_root_defaults_to_schema_location(spark, folder):
    schema = generate_scratch_schema_name()
    original = Warehouse.open(spark, schema, f"{folder}/with space")
    original.overwrite("numbers", spark.range(2), "Numbers.")
    reopened = Warehouse.open(spark, schema)
    assert reopened == original
    assert spark.read.parquet(reopened.path("numbers")).count() == 2
