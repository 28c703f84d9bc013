"""Tables commit atomically, retain their version history and can be queried through SQL."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from feedmill.storage.journal import Journal
from feedmill.storage.partitioning import hash_bucket_expr, lookup_by_keys, upsert
from feedmill.storage.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from feedmill.storage.table import SchemaMismatch
from tests.support import values


@pytest.fixture
def table(lakehouse):
    return lakehouse.gold.table("stock")


@pytest.fixture
def stock(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "id string, units int"
    ).coalesce(1)


def read_catalog_values(table) -> list:
    return values(table.spark.table(f"{table.namespace}.{table.name}"))


def test_versions_stay_readable_and_can_be_restored(table, stock):
    table.overwrite(stock(("a", 1)))
    table.append(stock(("b", 2)))
    table.overwrite(stock(("bad", 0)))
    table.restore(1)
    assert values(table.read()) == read_catalog_values(table) == [("a", 1), ("b", 2)]
    assert values(table.read(0)) == [("a", 1)]
    assert values(table.read(2)) == [("bad", 0)]
    operations = [version.operation for version in table.history()]
    assert operations == ["overwrite", "append", "overwrite", "restore 1"]


def test_failed_write_preserves_current_version(table, stock):
    table.overwrite(stock(("a", 1)), {"batch": 1})
    failing_df = stock(("b", 2)).withColumn(
        "units", raise_error("disk full").cast("int")
    )
    for write in (table.overwrite, table.append):
        with pytest.raises(PySparkException):
            write(failing_df, {"batch": 2})
    assert values(table.read()) == read_catalog_values(table) == [("a", 1)]
    assert table.tags() == {"batch": 1}


@pytest.mark.parametrize("bucketed", [False, True])
def test_upsert_inserts_updates_and_deletes_with_null_safe_keys(
    spark, table, stock, bucketed
):
    bucket_expr = hash_bucket_expr(spark, ["id"]) if bucketed else None
    table.overwrite(stock(("a", 1), ("b", 2), (None, 3)), partition_by=bucket_expr)
    is_sold_out = col("units") == 0
    upsert(
        table, stock(("a", 0), (None, 4), ("c", None)), ["id"], delete_if=is_sold_out
    )
    assert values(table.read()) == [(None, 4), ("b", 2), ("c", None)]
    upsert(table, stock(("a", 5), ("c", 0), ("d", 6)), ["id"], delete_if=is_sold_out)
    assert (
        values(table.read())
        == read_catalog_values(table)
        == [(None, 4), ("a", 5), ("b", 2), ("d", 6)]
    )
    keys_df = stock((None, 0), ("d", 0), ("x", 0)).select("id")
    assert values(lookup_by_keys(table, keys_df)) == [(None, 4), ("d", 6)]


def test_upsert_commits_one_version_and_rewrites_only_affected_bucket(
    spark, table, stock
):
    stock_df = stock(*((str(i), i) for i in range(100)))
    initial_version = table.overwrite(
        stock_df, {"batch": 1}, hash_bucket_expr(spark, ["id"])
    )
    upsert(table, stock(("7", -1)), ["id"])
    latest_version = table.current()
    assert (latest_version.number, latest_version.tags) == (1, {"batch": 1})
    assert len(set(initial_version.folders) - set(latest_version.folders)) == 1
    assert len(latest_version.folders) == len(initial_version.folders) == 4


def test_empty_table_preserves_schema(spark, table, stock):
    table.overwrite(stock(), partition_by=hash_bucket_expr(spark, ["id"]))
    assert spark.table(f"{table.namespace}.{table.name}").dtypes == stock().dtypes
    assert values(table.read()) == read_catalog_values(table) == []


def test_read_changes_returns_net_changes_unless_overwritten_or_restored(table, stock):
    table.overwrite(stock(("a", 1), ("b", 2)), partition_by="id")
    table.append(stock(("c", 3)))
    table.compact()
    table.replace(["a"], stock(("a", 4)))
    table.replace(["a"], stock(("a", 5)))
    assert [*map(values, table.read_changes(0, 4))] == [
        [("a", 5), ("c", 3)],
        [("a", 1)],
    ]
    assert [*map(values, table.read_changes(1, 2))] == [[], []]
    for version in (table.overwrite(stock(("d", 6))), table.restore(0)):
        assert table.read_changes(version.number - 1, version.number) is None


def test_append_rejects_schema_mismatch(table, stock):
    table.overwrite(stock(("a", 1)))
    for mismatched_df in (
        stock().drop("units"),
        stock().withColumn("units", lit("many")),
    ):
        with pytest.raises(SchemaMismatch):
            table.append(mismatched_df)


def test_reading_missing_table_or_version_raises(table, stock):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(stock())
    with pytest.raises(IndexError):
        table.read(1)


def test_journal_never_overwrites_existing_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for index in range(9):
        assert len(journal) == index
        journal.add(index, {"number": index})
    with pytest.raises(FileExistsError):
        journal.add(8, {})
    assert journal.latest() == {"number": 8}


def test_scratch_dir_is_deleted_on_scope_exit(spark, stock):
    with scratch_scope():
        scratch_dir = Path(scratch_folder(spark).path.removeprefix("file:"))
        assert values(materialize(stock(("a", 1)))) == [("a", 1)]
        assert scratch_dir.exists()
    assert not scratch_dir.exists()


def test_cluster_requires_configured_checkpoint_dir():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:/shared"})
        )
        == "hdfs:/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
