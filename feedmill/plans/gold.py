"""Gold layer: the five business tables.

``sales`` always means valid sales, as returned by ``silver.valid_sales``, and an order is one
sales line. Sales are aggregated before any join to avoid skew from best-selling products and the
walk-in account. The aggregates are stored as sums and counts, so an incremental update only has
to apply the changes from Silver.
"""

from collections.abc import Callable, Iterable, Mapping
from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, grouping, lit, when

from feedmill.functions.numbers import (
    AMOUNT_TYPE,
    PRICE_TYPE,
    mean_to_cents,
    null_as_zero,
    rounded_ratio,
)
from feedmill.operators.joins import look_up, union_by_name
from feedmill.operators.pruning import key_hashes, split_by_hashes
from feedmill.plans.silver import valid_sales
from feedmill.session import scale_shuffle_partitions
from feedmill.sources.feeds import CUSTOMERS, FEEDS, INVENTORY, SALES
from feedmill.storage.lakehouse import Builders, Namespace
from feedmill.storage.partitioning import hash_bucket_expr, lookup_by_keys
from feedmill.storage.scratch import materialize_compact, scratch_scope
from feedmill.storage.table import Table, Tags

OUT_OF_STOCK = "OUT OF STOCK"
REORDER_NOW = "REORDER NOW"
WATCH = "WATCH"
STOCK_OK = "OK"

# Stock threshold for the WATCH status, as a multiple of the reorder level (inclusive).
WATCH_FACTOR = Decimal("1.5")

# The Gold metrics reported for each grain (the column that sales are grouped by).
METRICS_BY_GRAIN = {
    "sale_date": (
        "total_revenue",
        "total_transactions",
        "total_units_sold",
        "avg_order_value",
    ),
    "product_id": ("total_units_sold", "total_revenue", "avg_selling_price"),
    "customer_id": (
        "total_orders",
        "total_spend",
        "avg_order_value",
        "first_purchase",
        "last_purchase",
    ),
}

TOTALS_TABLE = "sales_totals"
TOTALS_KEY = ("grain", *METRICS_BY_GRAIN)
ADDITIVE_COLUMNS = (
    "lines",
    "priced_lines",
    "total_transactions",
    "total_units_sold",
    "total_revenue",
    "total_price",
)

# Tag on Silver sales recording the latest version in which any sale was permanently deleted.
REMOVAL_TAG = "sales_removed_in"

# Maps a table's (old version, new version) to its (added rows, removed rows).
Changes = Mapping[tuple[int, int], tuple[DataFrame, DataFrame]]

# The revenue and units columns summed for each table's control totals.
CONTROL_COLUMNS = {
    "daily_revenue": ("total_revenue", "total_units_sold"),
    "product_performance": ("total_revenue", "total_units_sold"),
    "inventory_health": (None, "units_sold_period"),
    "customer_summary": ("total_spend", None),
    "executive_kpis": ("total_revenue", "total_units_sold"),
}


def metric_aggregates(names: Iterable[str]) -> list[Column]:
    """Return the aggregate expressions for the named sales metrics."""
    return [_metric_definitions()[name].alias(name) for name in names]


def totals_by(sales: DataFrame, grain: str) -> DataFrame:
    return sales.groupBy(grain).agg(*metric_aggregates(METRICS_BY_GRAIN[grain]))


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue, transactions, units and average order value for each day with sales."""
    return totals_by(sales, "sale_date")


def product_totals(sales: DataFrame) -> DataFrame:
    """Return units, revenue and average price per line (not per unit) for each product sold."""
    return totals_by(sales, "product_id")


def customer_totals(sales: DataFrame) -> DataFrame:
    """Return orders, spend and first and last purchase dates for each customer with sales."""
    return totals_by(sales, "customer_id")


def aggregate_all_grains(sales: DataFrame) -> DataFrame:
    """Aggregate ``ADDITIVE_COLUMNS`` and purchase dates by day, product and customer in one pass.

    ``grain`` names each row's grouping column; the other two grouping columns are null.
    """
    grain = coalesce(*(when(grouping(name) == 0, name) for name in METRICS_BY_GRAIN))
    groups = sales.groupingSets(
        [[name] for name in METRICS_BY_GRAIN], *METRICS_BY_GRAIN
    )
    return groups.agg(
        grain.alias("grain"),
        *metric_aggregates([*ADDITIVE_COLUMNS, "first_purchase", "last_purchase"]),
    )


def derive_metrics(totals: DataFrame, grain: str) -> DataFrame:
    """Derive the same metrics as ``totals_by`` from the output of ``aggregate_all_grains``."""
    revenue = col("total_revenue")
    derived = {
        "total_spend": revenue,
        "total_orders": col("total_transactions"),
        "avg_order_value": rounded_ratio(revenue, col("priced_lines"), 2).cast(
            AMOUNT_TYPE
        ),
        "avg_selling_price": rounded_ratio(col("total_price"), col("lines"), 2).cast(
            PRICE_TYPE
        ),
    }
    return (
        totals.filter(col("grain") == grain)
        .withColumns(derived)
        .select(grain, *METRICS_BY_GRAIN[grain])
    )


def lookup_totals(totals: Table, keys: DataFrame) -> DataFrame:
    """Look up stored metrics for a single-column DataFrame of dates, products or customers."""
    (grain,) = keys.columns
    lookup_keys = union_by_name(
        [totals.read(only=()).select(*METRICS_BY_GRAIN), keys]
    ).withColumn("grain", lit(grain))
    return derive_metrics(lookup_by_keys(totals, lookup_keys), grain)


def rebuild_totals(totals: Table, sales_table: Table) -> None:
    version = sales_table.version().number
    snapshot = sales_table.read(version)
    aggregated = scale_shuffle_partitions(
        aggregate_all_grains(valid_sales(snapshot)), snapshot
    )
    totals.overwrite(
        aggregated,
        {sales_table.name: version},
        hash_bucket_expr(totals.spark, TOTALS_KEY),
    )


def recompute_affected_totals(
    totals: Table, sales_table: Table, deleted_sales: DataFrame
) -> None:
    """Recompute only the totals affected by the ``deleted_sales`` of the latest version.

    Totals more than one version behind are left to ``update_totals``. Sales and totals are split
    by the same hashes, so each total is either recomputed from all of its sales or left unchanged.
    """
    version = sales_table.version().number
    if totals.tags().get(sales_table.name) != version - 1:
        return
    sales = valid_sales(sales_table.read(version))
    current_totals = totals.read()
    aggregates = metric_aggregates(
        [*ADDITIVE_COLUMNS, "first_purchase", "last_purchase"]
    )
    recomputed, unchanged = [], []
    for grain in METRICS_BY_GRAIN:
        hashes = materialize_compact(
            key_hashes(valid_sales(deleted_sales), [grain]).distinct()
        )
        affected_sales, _ = split_by_hashes(sales, hashes, [grain])
        recomputed.append(
            affected_sales.groupBy(grain).agg(lit(grain).alias("grain"), *aggregates)
        )
        unchanged.append(
            split_by_hashes(
                current_totals.filter(col("grain") == grain), hashes, [grain]
            )[1]
        )
    totals.replace(
        totals.partitions_of(current_totals),
        union_by_name(recomputed),
        {sales_table.name: version},
        union_by_name(unchanged),
    )


def update_totals(
    totals: Table, sales_table: Table, known_changes: Changes | None = None
) -> None:
    """Update totals incrementally, adding new Silver partitions and subtracting replaced ones.

    Passing ``known_changes`` avoids aggregating the unchanged rows in those partitions twice.
    First and last purchase dates are not additive, so a deletion triggers a full rebuild.
    """
    processed_version = totals.tags().get(sales_table.name, -1)
    latest = sales_table.version()
    if processed_version == latest.number:
        return
    version_range = (processed_version, latest.number)
    changes = (known_changes or {}).get(version_range) or sales_table.read_changes(
        *version_range
    )
    if changes is None or latest.tags.get(REMOVAL_TAG, -1) > processed_version:
        rebuild_totals(totals, sales_table)
        return
    added, replaced = (aggregate_all_grains(valid_sales(df)) for df in changes)
    reversals = replaced.withColumns({name: -col(name) for name in ADDITIVE_COLUMNS})
    deltas = materialize_compact(union_by_name([added, reversals]))
    affected_partitions = totals.partitions_of(deltas)
    updated_totals = (
        union_by_name([totals.read(only=affected_partitions), deltas])
        .groupBy(*TOTALS_KEY)
        .agg(
            *(
                F.sum(name).cast(deltas.schema[name].dataType).alias(name)
                for name in ADDITIVE_COLUMNS
            ),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )
    totals.replace(
        affected_partitions, updated_totals, {sales_table.name: latest.number}
    )


def product_performance(totals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Enrich ``product_totals`` with product attributes and gross margin at current unit cost."""
    price = col("avg_selling_price")
    margin = rounded_ratio((price - col("unit_cost")) * 100, price, 1)
    return totals.join(inventory, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        "total_units_sold",
        "total_revenue",
        "avg_selling_price",
        "unit_cost",
        margin.cast("double").alias("gross_margin_pct"),
    )


def reorder_urgency() -> Column:
    """Classify a Silver inventory row by reorder urgency, treating unknown stock as OK."""
    stock = col("stock_qty")
    levels = {
        OUT_OF_STOCK: stock == 0,
        REORDER_NOW: col("is_low_stock"),
        WATCH: stock <= col("reorder_level") * lit(WATCH_FACTOR),
    }
    return coalesce(
        *(when(condition, label) for label, condition in levels.items()), lit(STOCK_OK)
    )


def needs_reorder(urgency: Column) -> Column:
    return urgency.isin(OUT_OF_STOCK, REORDER_NOW)


def inventory_health(totals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return turnover and reorder urgency for each inventory product, given ``product_totals``."""
    units = null_as_zero("total_units_sold")
    turnover = rounded_ratio(units, greatest("stock_qty", lit(1)), 2)
    return inventory.join(totals, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        "supplier",
        "stock_qty",
        "reorder_level",
        units.alias("units_sold_period"),
        turnover.cast("double").alias("inventory_turnover_ratio"),
        reorder_urgency().alias("reorder_urgency"),
        "is_low_stock",
    )


def customer_summary(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join customers to ``customer_totals``; metrics are null for customers without sales."""
    return look_up(customers, totals, ["customer_id"])


def executive_kpis(totals: DataFrame) -> DataFrame:
    """Summarize the output of ``aggregate_all_grains`` in one row, even when there are no sales.

    Each customer and product with sales has one input row, so counts are exact distinct counts.
    """

    def sum_daily_metric(metric: str) -> Column:
        return F.sum(when(col("grain") == "sale_date", col(metric)))

    revenue = sum_daily_metric("total_revenue")
    avg_order_value = rounded_ratio(revenue, sum_daily_metric("priced_lines"), 2)
    return totals.agg(
        revenue.alias("total_revenue"),
        null_as_zero(sum_daily_metric("total_transactions")).alias(
            "total_transactions"
        ),
        avg_order_value.cast(AMOUNT_TYPE).alias("avg_order_value"),
        sum_daily_metric("total_units_sold").alias("total_units_sold"),
        count("customer_id").alias("unique_customers"),
        count("product_id").alias("unique_products_sold"),
        F.min("sale_date").alias("period_start"),
        F.max("sale_date").alias("period_end"),
    )


def table_builders(silver: Namespace, gold: Namespace) -> Builders:
    """Return builders for the five tables. Stored totals must be current; sales are not read."""
    totals = gold.read(TOTALS_TABLE)
    daily_metrics, product_metrics, customer_metrics = (
        derive_metrics(totals, grain) for grain in METRICS_BY_GRAIN
    )
    inventory = silver.read(INVENTORY.name)
    customers = silver.read(CUSTOMERS.name)

    def join_dimension(
        builder: Callable[..., DataFrame], metrics: DataFrame, dimension: DataFrame
    ) -> DataFrame:
        return scale_shuffle_partitions(builder(metrics, dimension), totals, dimension)

    return {
        "daily_revenue": lambda: daily_metrics.hint("rebalance"),
        "product_performance": lambda: join_dimension(
            product_performance, product_metrics, inventory
        ),
        "inventory_health": lambda: join_dimension(
            inventory_health, product_metrics, inventory
        ),
        "customer_summary": lambda: join_dimension(
            customer_summary, customer_metrics, customers
        ),
        "executive_kpis": lambda: executive_kpis(totals),
    }


def build_layer(silver: Namespace, gold: Namespace) -> DataFrame:
    """Rebuild the five Gold tables from Silver and return their control totals."""
    rebuild_totals(gold.table(TOTALS_TABLE), silver.table(SALES.name))
    gold.rebuild(table_builders(silver, gold), source_versions(silver))
    return control_totals(gold)


def update_layer(silver: Namespace, gold: Namespace) -> None:
    """Update the totals, then rebuild any Gold tables that are stale relative to Silver."""
    with scratch_scope():
        update_totals(gold.table(TOTALS_TABLE), silver.table(SALES.name))
    versions = source_versions(silver)
    stale_builders = {
        name: builder
        for name, builder in table_builders(silver, gold).items()
        if not versions.items() <= gold.table(name).tags().items()
    }
    gold.rebuild(stale_builders, versions)


def source_versions(silver: Namespace) -> Tags:
    """Return each Silver table's current version, for tagging downstream Gold tables."""
    return {feed.name: silver.table(feed.name).version().number for feed in FEEDS}


def control_totals(gold: Namespace) -> DataFrame:
    """Return the row count, revenue and units of each Gold table for reconciliation."""

    def sum_or_null(column: str | None, data_type: str) -> Column:
        return (F.sum(column) if column else lit(None)).cast(data_type)

    return union_by_name(
        gold.read(name).select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            sum_or_null(revenue_col, AMOUNT_TYPE).alias("revenue"),
            sum_or_null(units_col, "bigint").alias("units"),
        )
        for name, (revenue_col, units_col) in CONTROL_COLUMNS.items()
    )


@cache
def _metric_definitions() -> dict[str, Column]:
    revenue = F.sum("line_revenue")
    transactions = F.sum("transactions")
    return {
        "total_revenue": revenue,
        "total_spend": revenue,
        "total_transactions": transactions,
        "total_orders": transactions,
        "total_units_sold": F.sum("quantity"),
        "total_price": F.sum("unit_price"),
        "lines": count("*"),
        "priced_lines": count("line_revenue"),
        "avg_order_value": mean_to_cents("line_revenue"),
        "avg_selling_price": mean_to_cents("unit_price").cast(PRICE_TYPE),
        "first_purchase": F.min("sale_date"),
        "last_purchase": F.max("sale_date"),
    }
