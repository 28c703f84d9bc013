"""Test that the revenue cube scales to more buyers by adding tasks of bounded size."""

from pyspark.sql.functions import col, lit, spark_partition_id

from feedmill.analytics import revenue
from feedmill.plans import silver
from tests.support import values
from tests.workload import generate_sales


def test_cells_per_partition_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(revenue, "CELLS_PER_TASK", 200)
    sales_df = silver.valid_sales(silver.sales(generate_sales(spark, range(4000))))
    sales_df = sales_df.withColumns(
        {"sale_month": col("sale_date"), "category": lit("Bath")}
    )
    partition_sizes = values(
        revenue._aggregate_cells_by_buyer(sales_df)
        .groupBy(spark_partition_id())
        .count(),
        "count",
    )
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 300
