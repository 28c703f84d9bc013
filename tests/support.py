"""Helpers for building small test datasets and comparing results regardless of row order."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedmill.crosscheck import statement
from feedmill.plans.refresh import TABLES
from feedmill.sources.feeds import CUSTOMERS, FEEDS, INVENTORY, SALES, Feed
from feedmill.storage.lakehouse import LAYERS, Lakehouse

LOADED_AT = datetime(2024, 3, 10, 8)
LANDED_AT = datetime(2024, 9, 1, 8)

# One valid row per feed. All names and contact details in the tests are fictional.
VALID_VALUES = {
    SALES: ("S1", "PRD-1", "C1", "2024-03-09", "1", "10.00", "ST1", None),
    INVENTORY: (
        "PRD-1",
        "Oak Ladle",
        "Kitchen",
        "50",
        "10",
        "4.00",
        "2024-03-09",
        "Norvik",
    ),
    CUSTOMERS: (
        "C1",
        "Ada Lind",
        "ada@shop.example",
        "555-0101",
        "Oslo",
        "2023-01-05",
        "Plus",
    ),
}

ARCHIVE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
        "landed_at": pa.timestamp("us"),
    }
)


def bronze_row(feed: Feed, **changes) -> dict:
    audit_columns = {"_ingested_at": LOADED_AT, "_source_file": f"v01_{feed.name}.csv"}
    return {**dict(zip(feed.columns, VALID_VALUES[feed])), **audit_columns, **changes}


def sale(**changes) -> dict:
    return bronze_row(SALES, **changes)


def report(**changes) -> dict:
    return bronze_row(INVENTORY, **changes)


def customer(**changes) -> dict:
    return bronze_row(CUSTOMERS, **changes)


def archive_rows(
    file_name: str, *lines: str, first_line_no: int = 1, at: datetime = LANDED_AT
) -> list:
    """Build the archive rows for a file, one per line."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text, "landed_at": at}
        for line_no, text in enumerate(lines, first_line_no)
    ]


def bronze_table(feed: Feed, rows: list[dict]) -> pa.Table:
    types = dict.fromkeys(feed.schema.names, pa.string()) | {
        "_ingested_at": pa.timestamp("us")
    }
    return pa.Table.from_pylist(rows, pa.schema(types))


def bronze_frame(spark: SparkSession, feed: Feed, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(bronze_table(feed, rows), feed.schema)


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write the tables as Parquet extracts and return the directory; omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for feed in FEEDS:
        archive_name = f"landed_{feed.name}"
        raw_table = bronze_table(feed, tables.pop(feed.table, []))
        archive_table = pa.Table.from_pylist(
            tables.pop(archive_name, []), ARCHIVE_SCHEMA
        )
        pq.write_table(raw_table, data_dir / f"{feed.table}.parquet")
        pq.write_table(archive_table, data_dir / f"{archive_name}.parquet")
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for feed in FEEDS:
            for table in (feed.table, f"landed_{feed.name}"):
                connection.sql(
                    f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
                )
        return connection.sql(query).to_arrow_table()


def expected_frame(data_dir: str, name: str) -> pd.DataFrame:
    """Run a named SQL statement on a dataset and return the result as a pandas DataFrame."""
    return run_sql(data_dir, statement(name)).to_pandas()


def write_csv(path: Path, feed: Feed, *lines: str) -> None:
    """Write a vendor CSV file with the feed's standard header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join([",".join(feed.columns), *lines]) + "\n", encoding="utf-8"
    )


@contextmanager
def running_ahead(
    spark: SparkSession, queries: Mapping[str, Callable[..., DataFrame]], data_dir: str
) -> Iterator[dict[str, Future]]:
    """Run queries concurrently, since a single query on small data leaves most cores idle."""

    def run_query(query: Callable[..., DataFrame]) -> pa.Table:
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, query) for name, query in queries.items()}
        pool.shutdown(cancel_futures=True)


def selected_names(request) -> set[str]:
    """Return the ``name`` parameter values of the tests selected from the requesting module."""
    items = [item for item in request.session.items if item.module is request.module]
    return {
        item.callspec.params.get("name") for item in items if hasattr(item, "callspec")
    }


def values(rows: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as sorted scalars if exactly one column is requested."""
    records = _sorted_tuples((rows.select(*columns) if columns else rows).toArrow())
    return [value for (value,) in records] if len(columns) == 1 else records


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_tuples(actual), _sorted_tuples(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_same_layers(
    found: Lakehouse, wanted: Lakehouse, layers: Iterable[str] = LAYERS
) -> None:
    """Assert that all tables in the given layers match, ignoring ingestion timestamps."""
    for layer in layers:
        for name in TABLES[layer]:
            tables = (
                lakehouse.layer(layer).read(name).drop("_ingested_at")
                for lakehouse in (found, wanted)
            )
            assert_same_rows(*tables)


def _column_types(table: pa.Table) -> list:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sorted_tuples(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
