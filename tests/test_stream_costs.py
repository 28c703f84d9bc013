"""A micro-batch's shuffle volume depends on its own sales, not on those already stored."""

from functools import partial

import pytest

from feedmill.operators import pruning
from feedmill.plans import silver
from feedmill.sources.feeds import CUSTOMERS, INVENTORY, SALES
from feedmill.streaming import sales
from feedmill.streaming.runtime import StreamOptions, stream_from_folder
from tests.support import bronze_frame, customer, report, values
from tests.workload import WorkloadMetrics, generate_sales, measured

NUM_ROWS = 4000
REPEAT_CUSTOMER_EXPRS = {
    "customer_id": "concat('C', id % 80)",
    "product_id": "concat('PRD-', id div 80)",
}

# Long, incompressible synthetic IDs make any full-row shuffle visible in the shuffle bytes.
LONG_ID = "concat(sha2(string(id), 512), sha2(string(-id - 1), 512))"
LONG_ID_BYTES = 256


@pytest.fixture
def source(spark, tmp_path):
    def append_and_stream(feed, df):
        df.write.mode("append").parquet(str(tmp_path / feed.table))
        return stream_from_folder(
            spark, str(tmp_path / feed.table), feed, StreamOptions()
        )

    return append_and_stream


@pytest.fixture
def last_batch(spark, source):
    """Provide a helper that runs a job over sales batches and returns the last batch's metrics."""

    def measure_last_batch(job, *batches) -> WorkloadMetrics:
        for batch_df in batches[:-1]:
            job(source(SALES, batch_df)).awaitTermination()
        with measured(spark) as metrics:
            job(source(SALES, batches[-1])).awaitTermination()
        return metrics

    return measure_last_batch


def test_small_update_does_not_reaggregate_all_customers(
    spark, lakehouse, source, last_batch
):
    table = lakehouse.gold.table("spend")
    customer_source = source(CUSTOMERS, bronze_frame(spark, CUSTOMERS, [customer()]))
    job = partial(
        sales.keep_customer_summary,
        records=customer_source,
        state=lakehouse.silver,
        table=table,
    )
    existing_df = generate_sales(spark, range(NUM_ROWS), **REPEAT_CUSTOMER_EXPRS)
    metrics = last_batch(
        job,
        existing_df,
        generate_sales(spark, range(5), sale_id="null", **REPEAT_CUSTOMER_EXPRS),
    )
    assert metrics.shuffled_rows < 1.3 * NUM_ROWS
    assert values(table.read(), "customer_id", "total_orders", "total_spend") == [
        ("C1", 49, 500)
    ]


def test_small_update_does_not_reaggregate_all_products(spark, lakehouse, last_batch):
    inventory_table = lakehouse.silver.table("inventory")
    table = lakehouse.gold.table("products")
    inventory_table.overwrite(
        silver.inventory(bronze_frame(spark, INVENTORY, [report()]))
    )
    job = partial(
        sales.keep_product_performance,
        state=lakehouse.silver,
        table=table,
        inventory=inventory_table,
    )
    existing_df = generate_sales(spark, range(NUM_ROWS), **REPEAT_CUSTOMER_EXPRS)
    metrics = last_batch(
        job,
        existing_df,
        generate_sales(spark, range(5), sale_id="null", **REPEAT_CUSTOMER_EXPRS),
    )
    assert metrics.shuffled_rows < 1.3 * NUM_ROWS
    assert sum(values(table.read(), "total_revenue")) == 10 * NUM_ROWS


def test_daily_restatement_does_not_shuffle_existing_sales(
    spark, lakehouse, last_batch
):
    table = lakehouse.gold.table("daily_revenue")
    job = partial(sales.keep_daily_revenue, state=lakehouse.silver, table=table)
    existing_df = generate_sales(spark, range(NUM_ROWS), sale_id=LONG_ID)
    metrics = last_batch(
        job, existing_df, generate_sales(spark, range(5), sale_id="null")
    )
    assert metrics.shuffled_bytes < 0.2 * NUM_ROWS * LONG_ID_BYTES
    assert values(table.read(), "total_revenue", "total_transactions") == [
        (10 * NUM_ROWS, NUM_ROWS - 5)
    ]


def test_duplicates_above_broadcast_limit_do_not_shuffle_existing_sales(
    spark, lakehouse, last_batch, monkeypatch
):
    monkeypatch.setattr(pruning, "MAX_BROADCAST_HASHES", 30)
    table = lakehouse.gold.table("daily_revenue")
    job = partial(sales.keep_daily_revenue, state=lakehouse.silver, table=table)
    existing_df = generate_sales(spark, range(NUM_ROWS), sale_id=LONG_ID)
    metrics = last_batch(
        job,
        existing_df,
        generate_sales(spark, range(NUM_ROWS - 100, NUM_ROWS + 50), sale_id="null"),
    )
    assert metrics.shuffled_bytes < 0.2 * NUM_ROWS * LONG_ID_BYTES
    expected = [(10 * (NUM_ROWS + 50), NUM_ROWS - 100)]
    assert values(table.read(), "total_revenue", "total_transactions") == expected


def test_new_sales_are_shuffled_once(spark, lakehouse, last_batch):
    job = partial(sales.keep_sales, state=lakehouse.silver)
    metrics = last_batch(job, generate_sales(spark, range(NUM_ROWS), sale_id=LONG_ID))
    assert metrics.shuffled_bytes < 1.5 * NUM_ROWS * LONG_ID_BYTES
    assert lakehouse.silver.read(sales.LIVE_SALES).count() == NUM_ROWS
