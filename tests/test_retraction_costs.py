"""A retraction shuffles and re-aggregates only the data affected by the retracted sales."""

from feedmill.plans import bronze, gold, retraction, silver
from feedmill.sources.feeds import CUSTOMERS, INVENTORY, SALES
from tests.support import assert_same_rows, bronze_frame, customer, report
from tests.workload import generate_sales, measured

NUM_ROWS = 4000


def test_small_retraction_does_not_shuffle_unaffected_sales(spark, lakehouse):
    sales_df = generate_sales(
        spark,
        range(NUM_ROWS),
        customer_id="concat('C', id % 80)",
        product_id="if(id < 3, null, concat('PRD-', id div 80))",
        sale_date="if(id = 1, '2024-03-08', '2024-03-09')",
        _source_file="if(id < 5, 'v01_recalled.csv', 'v01_sound.csv')",
    )
    bronze.adopt_extract(sales_df, SALES, lakehouse.bronze)
    for feed, row in ((INVENTORY, report()), (CUSTOMERS, customer())):
        bronze.adopt_extract(bronze_frame(spark, feed, [row]), feed, lakehouse.bronze)
    silver.rebuild(bronze.read_stored_feeds(lakehouse.bronze), lakehouse.silver)
    gold.rebuild_totals(
        lakehouse.gold.table(gold.TOTALS_TABLE), lakehouse.silver.table(SALES.name)
    )
    with measured(spark) as metrics:
        retraction.withdraw_files(
            lakehouse, spark.createDataFrame(["v01_recalled.csv"], "string")
        )
    assert metrics.shuffled_rows < NUM_ROWS / 4
    remaining_df = silver.valid_sales(lakehouse.silver.read(SALES.name))
    assert remaining_df.count() == NUM_ROWS - 5
    assert_same_rows(
        lakehouse.gold.read(gold.TOTALS_TABLE), gold.aggregate_all_grains(remaining_df)
    )
