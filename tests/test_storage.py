"""Tests for table storage, merges, catalog registration and scratch space."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from salesfolio.sources.files import FileSystem
from salesfolio.sources.scratch import (
    frees_intermediates,
    shared_folder,
    stage,
    staging_scope,
)
from salesfolio.sources.tables import NamedTable, PlainTable
from tests.comparing import values


def make_pairs_df(spark, *rows):
    return spark.sql(
        f"VALUES {', '.join(map(repr, rows)).replace('None', 'NULL')} AS pairs (key, n)"
    )


def make_failing_df(spark):
    return spark.range(9).filter("id < 8 OR raise_error('disk on fire') IS NULL")


def test_failed_write_leaves_table_unchanged(spark, output):
    table = PlainTable(spark, output).replace(spark.range(2), "first")
    with pytest.raises(PySparkException, match="disk on fire"):
        table.replace(make_failing_df(spark), "second")
    reopened = PlainTable(spark, output)
    assert values(reopened.read()) == [(0,), (1,)]
    assert reopened.holds("first") and not reopened.holds("second")


def test_reader_keeps_snapshot_while_table_is_replaced(spark, output):
    table = NamedTable(spark, "editions", "kept", f"{output}/with blank").replace(
        spark.range(1), "first"
    )
    snapshot_df = spark.sql("SELECT * FROM editions.kept")
    with pytest.raises(PySparkException, match="disk on fire"):
        table.replace(make_failing_df(spark), "second")
    assert table.holds("first") and table.prepared("second") is None
    new_version = table.prepare(spark.range(5, 6), "second")
    assert table.prepared("second") == new_version and values(table.read()) == [(0,)]
    assert table.switch_to(new_version).holds("second")
    assert values(snapshot_df) == [(0,)] and values(
        spark.sql("SELECT * FROM editions.kept")
    ) == [(5,)]
    assert values(table.switch_to(table.unused_folders()[0]).read()) == [(0,)]


def test_version_switch_is_atomic_for_concurrent_readers(spark, output):
    table = NamedTable(spark, "editions", "busy", output)
    reader_session = spark.newSession()
    versions = [
        table.prepare(spark.range(0, 40, 1, 4).selectExpr(f"{number} AS edition"))
        for number in range(2)
    ]
    table.switch_to(versions[0])

    def read_summary() -> tuple:
        reader_session.catalog.refreshTable("editions.busy")
        return tuple(
            reader_session.sql(
                "SELECT count(*), max(edition) - min(edition) FROM editions.busy"
            ).first()
        )

    with ThreadPoolExecutor(2) as pool:
        futures = [pool.submit(read_summary) for _ in range(20)]
        while not futures[-1].done():
            versions.reverse()
            table.switch_to(versions[0])
    assert {future.result() for future in futures} == {(40, 0)}


def test_named_table_stays_readable_while_columns_are_added(spark, output, monkeypatch):
    table = NamedTable(spark, "editions", "widened", output).replace(
        make_pairs_df(spark, ("old", 1))
    )
    evolved_version = table.prepare(
        make_pairs_df(spark, ("new", 2)).selectExpr("*", "array(3) AS `one more`")
    )
    reader_session = spark.newSession()
    original_sql = spark.sql
    observed_rows = []

    def run_and_read(statement: str):
        result = original_sql(statement)
        reader_session.catalog.refreshTable("editions.widened")
        observed_rows.extend(
            row
            for row in values(reader_session.table("editions.widened"))
            if row not in observed_rows
        )
        return result

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", run_and_read)
        table.switch_to(evolved_version)
    assert observed_rows == [("old", 1), ("new", 2), ("new", 2, [3])]
    assert values(table.replace(make_pairs_df(spark, ("retyped", "4"))).read()) == [
        ("retyped", "4")
    ]


def test_empty_table_preserves_schema_and_missing_table_raises(spark, output):
    table = PlainTable(spark, output, partition_by=["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    empty_df = table.replace(make_pairs_df(spark, ("a", 1)).limit(0)).read()
    assert empty_df.dtypes == [("key", "string"), ("n", "int")] and empty_df.isEmpty()


@pytest.mark.parametrize("failing_rename", ["until-", "current"])
def test_interrupted_swap_leaves_plain_table_intact(
    spark, output, monkeypatch, failing_rename
):
    table = PlainTable(spark, f"{output}/current").replace(spark.range(1), "first")
    original_rename = FileSystem.rename

    def rename_or_fail(fs, source, target):
        if Path(target).name.startswith(failing_rename):
            raise OSError("power cut")
        original_rename(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileSystem, "rename", rename_or_fail)
        table.replace(spark.range(5, 6), "second")
    assert values(table.read()) == [(0,)] and not table.holds("second")
    assert table.replace(spark.range(5, 6), "second").holds("second")
    assert values(spark.read.parquet(table.path)) == [(5,)]
    assert len(table.unused_folders()) == 2


def test_job_retains_only_staged_tables_referenced_by_result(spark):
    staged_files = []

    @frees_intermediates
    def job():
        first_df = stage(spark.range(3), "first")
        second_df = stage(first_df, "second")
        staged_files.extend(
            Path(urlparse(df.inputFiles()[0]).path) for df in (first_df, second_df)
        )
        return second_df.join(second_df.filter("id > 0"), "id")

    with staging_scope():
        assert job().count() == 2
        assert [file.exists() for file in staged_files] == [False, True]
    assert not staged_files[1].exists()


def test_staging_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = stage(spark.range(3), "outside")
    with staging_scope():
        scoped_file = Path(
            urlparse(stage(spark.range(3), "inside").inputFiles()[0]).path
        )
        assert (
            scoped_file.is_relative_to(urlparse(shared_folder(spark)).path)
            and scoped_file.exists()
        )
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
