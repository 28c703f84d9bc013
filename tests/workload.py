"""Helpers for generating synthetic sales in bulk and collecting Spark stage metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from feedmill.sources.feeds import SALES
from tests.support import sale

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@dataclass
class WorkloadMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    memory_bytes: int = 0
    rows_held_by_a_scan: float = 0
    rows_held_after_a_shuffle: float = 0


def generate_sales(spark: SparkSession, id_range: range, **overrides: str) -> DataFrame:
    """Generate distinct Bronze sales; ``overrides`` maps columns to SQL expressions over ``id``."""
    default_exprs = {
        "sale_id": "concat('S', id)",
        "product_id": "concat('PRD-', id)",
        "customer_id": "concat('C', id)",
    }
    columns = {name: lit(value) for name, value in sale().items()}
    columns |= {
        name: expr(sql_expr) for name, sql_expr in (default_exprs | overrides).items()
    }
    ids_df = spark.range(id_range.start, id_range.stop, numPartitions=4)
    return ids_df.select(
        [columns[f.name].cast(f.dataType).alias(f.name) for f in SALES.schema]
    )


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Aggregate metrics for the stages run in the block, with auto broadcast joins disabled."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = WorkloadMetrics()

    def iter_latest_stages() -> Iterator:
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, [])
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    baseline_stage_id = next((stage.stageId() for stage in iter_latest_stages()), -1)
    original_threshold = spark.conf.get(BROADCAST_SETTING)
    spark.conf.set(BROADCAST_SETTING, "-1")
    try:
        yield metrics
    finally:
        spark.conf.set(BROADCAST_SETTING, original_threshold)
    for stage in iter_latest_stages():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.memory_bytes += stage.peakExecutionMemory()
        if stage.inputRecords() and stage.peakExecutionMemory():
            rows_per_task = (
                min(stage.inputRecords(), stage.shuffleWriteRecords())
                / stage.numTasks()
            )
            metrics.rows_held_by_a_scan = max(
                metrics.rows_held_by_a_scan, rows_per_task
            )
        if stage.peakExecutionMemory():
            rows_per_task = stage.shuffleReadRecords() / stage.numTasks()
            metrics.rows_held_after_a_shuffle = max(
                metrics.rows_held_after_a_shuffle, rows_per_task
            )
