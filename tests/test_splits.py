"""The number of sales each task reads, and therefore sorts, stays bounded as the table grows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from feedmill.dataset import Dataset
from feedmill.plans import queries as plans
from feedmill.quality import queries as quality
from feedmill.session import session_settings
from feedmill.sources.feeds import SALES
from tests.support import values, write_dataset
from tests.workload import generate_sales, measured

NUM_ROWS = 120_000
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

# Simulate a table so large that the core count no longer keeps input splits small.
SINGLE_CORE_CONF = {"spark.sql.files.minPartitionNum": "1"}


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory) -> Dataset:
    """Return a dataset with about 40 MB of synthetic sales whose IDs are incompressible."""
    data_dir = write_dataset(tmp_path_factory.mktemp("large"))
    hash_exprs = ", ".join(f"unhex(sha2(concat(id, '-{n}'), 512))" for n in range(5))
    sales_df = generate_sales(
        spark, range(NUM_ROWS), sale_id=f"base64(concat({hash_exprs}))"
    )
    writer = sales_df.write.mode("overwrite").option("maxRecordsPerFile", 10_000)
    writer.parquet(f"{data_dir}/raw_sales.parquet")
    return Dataset(spark, data_dir)


def max_partition_rows(df) -> int:
    return max(values(df.groupBy(spark_partition_id()).count(), "count"))


def test_extracts_are_read_in_small_splits_without_changing_session_config(
    spark, large
):
    with session_settings(spark, SINGLE_CORE_CONF | {SPLIT_SETTING: "1g"}):
        sales_df = large.raw(SALES)
        assert max_partition_rows(sales_df) < NUM_ROWS / 2
        assert sales_df.sparkSession is spark and spark.conf.get(SPLIT_SETTING) == "1g"


def test_smaller_session_split_size_is_respected(spark, large):
    with session_settings(spark, SINGLE_CORE_CONF | {SPLIT_SETTING: "4m"}):
        assert max_partition_rows(large.raw(SALES)) == 10_000


def test_single_large_table_file_is_read_in_small_splits(spark, large, lakehouse):
    with session_settings(spark, SINGLE_CORE_CONF):
        stored_df = lakehouse.bronze.store(SALES.table, large.raw(SALES).coalesce(1))
        assert max_partition_rows(stored_df) < 0.7 * NUM_ROWS


@pytest.mark.parametrize(
    "query",
    [
        plans.daily_revenue_restatement,
        plans.gold_layer_build,
        plans.gold_sql_dashboard,
        quality.sales_exclusion_audit,
        plans.silver_layer_build,
        plans.silver_sales,
        quality.vendor_quality_scorecard,
    ],
)
def test_sales_are_deduplicated_per_input_split(spark, large, query):
    (conf_key,) = SINGLE_CORE_CONF
    spark.conf.set(conf_key, SINGLE_CORE_CONF[conf_key])
    try:
        with measured(spark) as metrics:
            query(spark, large.path).write.format("noop").mode("append").save()
    finally:
        spark.conf.unset(conf_key)
    assert 0 < metrics.rows_held_by_a_scan <= NUM_ROWS / 2
