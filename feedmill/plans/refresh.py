"""Resumable full refresh from vendor files to Gold.

Each table is tagged with the refresh id in the same commit that writes its rows.
A table is therefore complete if and only if its tag matches the current refresh.
"""

import logging
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from feedmill.functions.dates import utc_now
from feedmill.operators.joins import union_by_name
from feedmill.plans import bronze, gold, silver
from feedmill.sources.feeds import FEEDS, SALES
from feedmill.storage.files import Folder
from feedmill.storage.journal import Journal
from feedmill.storage.lakehouse import Lakehouse
from feedmill.storage.scratch import scratch_scope

log = logging.getLogger(__name__)

TABLES = {
    "bronze": [feed.table for feed in FEEDS],
    "silver": [feed.name for feed in FEEDS],
    "gold": list(gold.CONTROL_COLUMNS),
}
STEPS = [f"{layer}.{name}" for layer, names in TABLES.items() for name in names]


@dataclass(frozen=True)
class RefreshRun:
    """State of one refresh attempt, with everything needed to resume it."""

    refresh_id: str
    run_no: int
    landing_dir: str
    ingested_at: str
    finished: bool = False


def start(landing_dir: str, lakehouse: Lakehouse, stop_after: str = STEPS[-1]) -> None:
    """Rebuild every table, or those up to a step such as "silver.sales", from the vendor files."""
    if stop_after not in STEPS:
        raise ValueError(f"stop_after must be one of {STEPS}, not {stop_after!r}")
    landing = Folder(lakehouse.bronze.spark, landing_dir)
    run = RefreshRun(uuid4().hex, 1, landing.path, utc_now().isoformat())
    _execute_steps(run, lakehouse, STEPS[: STEPS.index(stop_after) + 1])


def resume(lakehouse: Lakehouse) -> None:
    """Resume the latest refresh, writing only the tables it did not complete."""
    record = _run_journal(lakehouse).latest()
    if record is None:
        raise FileNotFoundError(
            f"no refresh has been started in {lakehouse.bronze.path}"
        )
    last_run = RefreshRun(**record)
    if not last_run.finished:
        _execute_steps(replace(last_run, run_no=last_run.run_no + 1), lakehouse, STEPS)


def is_unfinished(lakehouse: Lakehouse) -> bool:
    """Return whether the latest refresh stopped before completing all of its tables."""
    record = _run_journal(lakehouse).latest()
    return record is not None and not record["finished"]


def summary(lakehouse: Lakehouse) -> DataFrame:
    """Return the stored executive KPIs with the row count of each layer."""

    def count_layer_rows(layer: str) -> Column:
        df = union_by_name(
            lakehouse.layer(layer).read(name).select() for name in TABLES[layer]
        )
        return df.agg(F.count("*")).scalar().alias(f"{layer}_rows")

    return lakehouse.gold.read("executive_kpis").select(
        "*", *map(count_layer_rows, TABLES)
    )


def table_states(lakehouse: Lakehouse) -> DataFrame:
    """List each table of a finished refresh with the run that wrote it and its row count."""

    def get_table_state(layer: str, name: str) -> DataFrame:
        table = lakehouse.layer(layer).table(name)
        return table.read().select(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            lit(table.tags().get("run_no")).cast("int").alias("written_in_run"),
            F.count("*").alias("row_count"),
        )

    return union_by_name(
        get_table_state(layer, name)
        for layer, names in TABLES.items()
        for name in names
    )


def _execute_steps(run: RefreshRun, lakehouse: Lakehouse, steps: list[str]) -> None:
    journal = _run_journal(lakehouse)
    journal.add(len(journal), asdict(run))
    for layer, table_names in TABLES.items():
        namespace = lakehouse.layer(layer)
        pending = [
            name
            for name in table_names
            if f"{layer}.{name}" in steps
            and namespace.table(name).tags().get("refresh_id") != run.refresh_id
        ]
        if pending:
            with scratch_scope():
                _build_tables(layer, pending, run, lakehouse)
    if steps == STEPS:
        journal.add(len(journal), asdict(replace(run, finished=True)))


def _build_tables(
    layer: str, table_names: list[str], run: RefreshRun, lakehouse: Lakehouse
) -> None:
    tags = {"refresh_id": run.refresh_id, "run_no": run.run_no}
    if layer == "bronze":
        feeds = [feed for feed in FEEDS if feed.table in table_names]
        ingested_at = datetime.fromisoformat(run.ingested_at)
        bronze.load(run.landing_dir, feeds, lakehouse.bronze, ingested_at, tags)
        _log_load_profile(lakehouse)
    elif layer == "silver":
        feeds = bronze.read_stored_feeds(lakehouse.bronze)
        pending = {feed: df for feed, df in feeds.items() if feed.name in table_names}
        silver.rebuild(
            pending, lakehouse.silver, tags | bronze.stored_versions(lakehouse.bronze)
        )
    else:
        gold.update_totals(
            lakehouse.gold.table(gold.TOTALS_TABLE), lakehouse.silver.table(SALES.name)
        )
        builders = gold.table_builders(lakehouse.silver, lakehouse.gold)
        pending = {name: builders[name] for name in table_names}
        lakehouse.gold.rebuild(pending, tags | gold.source_versions(lakehouse.silver))


def _log_load_profile(lakehouse: Lakehouse) -> None:
    bronze.log_schemas(lakehouse.bronze)
    for feed, metric, count in bronze.profile_load(lakehouse.bronze).collect():
        log.info("Bronze %s: %s = %d", feed, metric, count)


def _run_journal(lakehouse: Lakehouse) -> Journal:
    return Journal(lakehouse.bronze.spark, f"{lakehouse.bronze.path}/refresh_runs")
