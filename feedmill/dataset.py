"""Input datasets for the named queries: a folder of Parquet extracts or a lakehouse."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmill.plans import bronze, gold, silver
from feedmill.session import scale_shuffle_partitions
from feedmill.sources.feeds import CUSTOMERS, INVENTORY, SALES, Feed
from feedmill.sources.landing import ARCHIVE_SCHEMA, LandedFiles
from feedmill.storage.files import Folder
from feedmill.storage.lakehouse import Lakehouse
from feedmill.storage.parquet import read_with_small_splits
from feedmill.storage.partitioning import day_partition_expr
from feedmill.storage.scratch import materialize, scale_report_shuffle
from feedmill.storage.table import Table

# Last day of the reporting period, used as the default ``as_of`` date for queries.
PERIOD_END = date(2024, 6, 30)


class Dataset:
    """A folder of Parquet extracts from which Silver and Gold are derived at query time.

    ``raw_<feed>.parquet`` contains a feed's Bronze rows, and ``landed_<feed>.parquet`` archives
    the raw lines of files that have not been ingested yet.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def raw(self, feed: Feed) -> DataFrame:
        return self._read(feed.table, feed.schema)

    def archive(self, feed: Feed) -> DataFrame:
        return self._read(f"landed_{feed.name}", ARCHIVE_SCHEMA)

    def landed(self, feed: Feed) -> LandedFiles:
        return LandedFiles.from_archive(self.archive(feed), feed)

    def sales(self) -> DataFrame:
        return silver.sales(self.raw(SALES))

    def store_sales(self, table: Table) -> None:
        """Overwrite ``table`` with Silver sales, partitioned by day."""
        sales_df = scale_shuffle_partitions(self.sales(), self._sales_input())
        table.overwrite(
            sales_df, partition_by=day_partition_expr(self.spark, "sale_date")
        )

    def sales_report(self, build_report: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Build a report on the full ``sales``, scaling the deduplication shuffle to the input."""
        return scale_report_shuffle(build_report(self.sales()), self._sales_input())

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize a subset of a layer so that repeated reads do not recompute it."""
        return materialize(df)

    def valid_sales(self) -> DataFrame:
        return (
            silver.distinct_sales(self.raw(SALES))
            .filter("is_valid_record")
            .drop("copies")
        )

    def stock_reports(self) -> DataFrame:
        return silver.clean_inventory(self.raw(INVENTORY))

    def inventory(self) -> DataFrame:
        return silver.inventory(self.raw(INVENTORY))

    def customers(self) -> DataFrame:
        return silver.customers(self.raw(CUSTOMERS))

    def current_customers(self) -> DataFrame:
        return silver.current_customers(self.customers())

    def daily_revenue(self) -> DataFrame:
        return gold.daily_revenue(self.valid_sales())

    def sales_layers(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return distinct Bronze sales, Silver sales and daily revenue, deduplicating only once."""
        deduped_df = materialize(
            silver.distinct_sales(self.raw(SALES)).drop(*silver.SALE_DETAILS)
        )
        return (
            deduped_df,
            deduped_df,
            gold.daily_revenue(deduped_df.filter("is_valid_record")),
        )

    def _sales_input(self) -> DataFrame:
        return self.raw(SALES)

    def _read(self, extract_name: str, schema: StructType | str) -> DataFrame:
        return read_with_small_splits(
            self.spark, schema, f"{self.path}/{extract_name}.parquet"
        )


class StoredDataset(Dataset):
    """A dataset that reads persisted lakehouse layers instead of recomputing them."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._lakehouse = Lakehouse.at(spark, path)

    def raw(self, feed: Feed) -> DataFrame:
        bronze_df = self._lakehouse.bronze.read(feed.table).select(feed.schema.names)
        return bronze.exclude_withdrawn_files(bronze_df, feed, self._lakehouse.bronze)

    def landed(self, feed: Feed) -> LandedFiles:
        """Return the files in the landing folder last used to load the feed's Bronze table."""
        landing_dir = (
            self._lakehouse.bronze.table(feed.table).tags().get(bronze.LANDING_TAG)
        )
        if landing_dir is None:
            raise FileNotFoundError(
                f"no {feed.name} files have been loaded into {self.path}"
            )
        return LandedFiles.from_folder(self.spark, landing_dir, feed)

    def sales(self) -> DataFrame:
        return self._lakehouse.silver.read(SALES.name)

    def reusable(self, df: DataFrame) -> DataFrame:
        return df

    def valid_sales(self) -> DataFrame:
        return silver.valid_sales(self.sales())

    def inventory(self) -> DataFrame:
        return self._lakehouse.silver.read(INVENTORY.name)

    def customers(self) -> DataFrame:
        return self._lakehouse.silver.read(CUSTOMERS.name)

    def daily_revenue(self) -> DataFrame:
        return self._lakehouse.gold.read("daily_revenue")

    def sales_layers(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (
            silver.distinct_sales(self.raw(SALES)),
            self.sales(),
            self.daily_revenue(),
        )

    def _sales_input(self) -> DataFrame:
        return self.sales()


def open_dataset(spark: SparkSession, path: str) -> Dataset:
    """Return a ``StoredDataset`` if ``path`` has a Silver layer, otherwise a ``Dataset``."""
    dataset_cls = StoredDataset if Folder(spark, path).contains("silver") else Dataset
    return dataset_cls(spark, path)
