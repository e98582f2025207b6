"""Tests that writes are atomic and loads are idempotent."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from farelane.session import (
    create_local_dataframe,
    get_shared_dir,
    new_work_dir,
    working_tables,
)
from farelane.sources.tables import read_parquet
from farelane.storage.load_table import IncrementalTable, UpsertTable
from farelane.storage.versions import VersionLog, publish
from tests.support import to_sorted_tuples


def make_failing_df(spark):
    return spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error("lost"))
        .otherwise(F.col("id"))
        .alias("id")
    )


def test_publish_overwrites_table_atomically(spark, output):
    publish(spark.range(1), output)
    publish(spark.range(5, 7), output)
    with pytest.raises(Exception, match="lost"):
        publish(make_failing_df(spark), output)
    assert to_sorted_tuples(read_parquet(spark, output)) == [(5,), (6,)]


def test_commit_once_is_idempotent_for_label_with_special_characters(spark, output):
    written_folders = []
    label = "2024/01/02 10:00 =é%"
    folders = [
        VersionLog(spark, output).commit_once(label, written_folders.append)
        for _ in range(2)
    ]
    assert folders == written_folders * 2


def test_failed_load_leaves_table_unchanged_and_can_be_retried(spark, output):
    IncrementalTable(spark, output, "id bigint").apply("first", spark.range(2))
    with pytest.raises(Exception, match="lost"):
        IncrementalTable(spark, output, "id bigint").apply(
            "second", make_failing_df(spark)
        )
    assert to_sorted_tuples(IncrementalTable(spark, output, "id bigint").read()) == [
        (0,),
        (1,),
    ]

    for _ in range(2):
        IncrementalTable(spark, output, "id bigint").apply("second", spark.range(1))
    assert to_sorted_tuples(IncrementalTable(spark, output, "id bigint").read()) == [
        (0,),
        (0,),
        (1,),
    ]


def test_compaction_preserves_table_contents(spark, output):
    schema = "key int, load int"
    latest_by_key = {}
    all_rows = []
    upsert_table = UpsertTable(spark, f"{output}/a", schema, ["key"])
    append_table = IncrementalTable(spark, f"{output}/b", schema)
    for load_id in range(6):
        rows = [(key, load_id) for key in (load_id % 3, 10 + load_id, None)]
        for table in (upsert_table, append_table):
            table.apply(load_id, create_local_dataframe(spark, rows, schema))
            if load_id % 3 == 1:
                table.compact()
        latest_by_key.update(rows)
        all_rows += rows
        assert to_sorted_tuples(upsert_table.read()) == to_sorted_tuples(
            list(latest_by_key.items())
        )
        assert to_sorted_tuples(append_table.read()) == to_sorted_tuples(all_rows)


def test_loads_write_incremental_files_and_compaction_replaces_them(spark, output):
    table = IncrementalTable(spark, output, "id bigint")
    for load_id in range(9):
        table.apply(load_id, spark.range(load_id, load_id + 1, numPartitions=1))
    load_folders = [version.folder for version in VersionLog(spark, output).committed]
    assert (
        spark.read.parquet(*load_folders).count() == 9
        and table.replaced_folders() == []
    )

    IncrementalTable(spark, output, "id bigint").compact()
    for load_id in (8, 9):
        table.apply(load_id, spark.range(load_id, load_id + 1))
    assert table.replaced_folders() == load_folders
    assert not any(
        folder in file for folder in load_folders for file in table.read().inputFiles()
    )
    assert to_sorted_tuples(table.read()) == [(load_id,) for load_id in range(10)]


def test_working_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), working_tables(spark) as materialize:
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
        raise ZeroDivisionError
    assert not file.parents[1].exists() and file.parents[2].exists()


def make_fake_session(master: str, conf: dict[str, str]):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_work_dir_is_under_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_work_dir(session, "legs").startswith("hdfs:///shared/legs-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session(master, {}))
