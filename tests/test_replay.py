"""Test that bronze replay splits rows into batches without buffering them."""

from feedmill.sources.replay import BronzeReplay
from tests.support import assert_same_rows
from tests.workload import generate_sales, measured


def test_replay_batches_all_rows_without_buffering_in_memory(spark):
    sales = generate_sales(spark, range(1000), _source_file="concat('v01_', id % 20)")
    with measured(spark) as metrics:
        replay = BronzeReplay(sales)
    assert metrics.memory_bytes == 0
    assert list(replay) == [0, 1, 2]
    assert_same_rows(spark.read.parquet(replay.inbox, recursiveFileLookup=True), sales)
