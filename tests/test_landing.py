"""Test CSV ingestion from a landing folder. All files and malformed lines are synthetic."""

import gzip

import pytest
from pyspark.errors import PySparkException

from feedmill.dataset import Dataset
from feedmill.plans import bronze
from feedmill.quality import layouts, profiles
from feedmill.session import session_settings
from feedmill.sources import landing
from feedmill.sources.feeds import INVENTORY, SALES
from feedmill.sources.landing import LandedFiles
from feedmill.sources.replay import restore_files
from feedmill.storage.scratch import materialize
from tests.support import archive_rows, assert_same_rows, values, write_csv


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    folder = tmp_path / "inventory"
    (folder / "late").mkdir(parents=True)
    (folder / "a.csv").write_bytes(
        "﻿Product ID,stock_qty\r\nP1, 5\r\n\r\nP2\r\n".encode()
    )
    (folder / "late" / "b 100%.csv").write_text(
        'STOCK QTY,note,product_id\n7,"x, y",P3'
    )
    (folder / "c.csv.gz").write_bytes(gzip.compress(b"product_id\nP4\nproduct_id\n"))
    (folder / "empty.csv").touch()
    df = LandedFiles.from_folder(spark, str(tmp_path), INVENTORY).rows()
    assert df.schema.simpleString() == INVENTORY.bronze_schema.simpleString()
    assert values(df, "product_id", "stock_qty", "_corrupt_record", "_source_file") == [
        ("P1", " 5", None, "a.csv"),
        ("P2", None, "P2", "a.csv"),
        ("P3", "7", None, "b 100%.csv"),
        ("P4", None, None, "c.csv.gz"),
        ("product_id", None, None, "c.csv.gz"),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        f"S{line_no},short" if line_no % 50 == 0 else "S,,,,,,,"
        for line_no in range(2, 600)
    ]
    write_csv(tmp_path / "sales.csv", SALES, *lines)
    expected = [(line_no, f"S{line_no},short", 8, 2) for line_no in range(50, 600, 50)]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        landed = LandedFiles.from_folder(spark, str(tmp_path), SALES)
        assert (
            values(bronze.corrupt_records(landed).drop("feed", "file_name")) == expected
        )
        assert landed.rows().count() == len(lines)
    with pytest.raises(PySparkException, match="no longer split"):
        landed.rows().count()


def test_bronze_load_materializes_only_headers(lakehouse, tmp_path, monkeypatch):
    materialized_tables = []

    def materialize_spy(df):
        materialized_tables.append((materialized_df := materialize(df)).toArrow())
        return materialized_df

    monkeypatch.setattr(landing, "materialize", materialize_spy)
    header = ",".join(SALES.columns)
    write_csv(tmp_path / "sales.csv", SALES, *["S1,,,,,,,"] * 500, header)
    bronze_df = bronze.load_feed(str(tmp_path), SALES, lakehouse.bronze)
    assert values(bronze_df.groupBy("sale_id").count()) == [("S1", 500), ("sale_id", 1)]
    assert [table["opening"].to_pylist() for table in materialized_tables] == [[header]]


@pytest.mark.parametrize("lines_per_part", [3, 1000])
def test_restored_delivery_is_reported_as_one_file(spark, tmp_path, lines_per_part):
    lines = archive_rows(
        "v01_a.csv", "sale_id,size", "S2,1", "S3,2", "S4,3", "S5,4", "S6"
    )
    lines += archive_rows("v01_a.csv", "S9,5", "S10,x", "S11", first_line_no=9)
    archive_df = spark.createDataFrame(lines, landing.ARCHIVE_SCHEMA)
    restore_files(archive_df, str(tmp_path / "sales"), lines_per_part)
    landed = LandedFiles.from_folder(spark, str(tmp_path), SALES)
    for build_report in (bronze.corrupt_records, layouts.diagnose_corrupt_records):
        assert values(build_report(landed), "line_no", "line_text") == [
            (6, "S6"),
            (11, "S11"),
        ]
    assert values(profiles.inferred_types(landed).drop("feed")) == [
        ("v01_a.csv", 1, "sale_id", "string", 6),
        ("v01_a.csv", 2, "size", "string", 6),
    ]


def test_line_numbers_continue_across_part_files(spark, tmp_path):
    for part in range(3):
        path = tmp_path / "sales" / "file_name=v01_a.csv.parts" / f"part-{part}.csv"
        write_csv(path, SALES, "S,,,,,,,", f"short {part}")
    corrupt_df = bronze.corrupt_records(
        LandedFiles.from_folder(spark, str(tmp_path), SALES)
    )
    assert values(corrupt_df, "file_name", "line_no", "line_text") == [
        ("v01_a.csv", 3, "short 0"),
        ("v01_a.csv", 5, "short 1"),
        ("v01_a.csv", 7, "short 2"),
    ]


def test_unmatched_fields_are_captured_with_reason(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        'sale_id,Colour,SALE ID,\nS1,"re,d",S2, ,late\nS3,,,\n'
    )
    unmatched_df = bronze.unmatched_fields(
        LandedFiles.from_folder(spark, str(tmp_path), SALES)
    )
    assert values(unmatched_df.drop("feed", "file_name")) == [
        (2, 2, "Colour", "re,d", "undeclared_column", True),
        (2, 3, "SALE ID", "S2", "repeated_column", True),
        (2, 4, None, " ", "undeclared_column", True),
        (2, 5, None, "late", "beyond_header", True),
    ]


def test_archive_round_trips_through_part_files(spark, messy_dir, tmp_path):
    dataset = Dataset(spark, messy_dir)
    restore_files(dataset.archive(SALES), str(tmp_path / "sales"), lines_per_part=50)
    restored = LandedFiles.from_folder(spark, str(tmp_path), SALES)
    archived = dataset.landed(SALES)
    assert_same_rows(
        restored.rows().drop("_ingested_at"), archived.rows().drop("_ingested_at")
    )


def test_load_uses_single_timestamp_and_overwrites_previous_load(lakehouse, tmp_path):
    for name in ("a.csv", "b.csv"):
        write_csv(tmp_path / "sales" / name, SALES, "S1,,,,,,,")
        bronze_df = bronze.load_feed(str(tmp_path), SALES, lakehouse.bronze)
    assert values(bronze_df, "_source_file") == ["a.csv", "b.csv"]
    assert len(set(values(bronze_df, "_ingested_at"))) == 1


def test_missing_feed_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sales"):
        LandedFiles.from_folder(spark, str(tmp_path), SALES)
