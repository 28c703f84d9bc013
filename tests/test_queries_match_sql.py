"""Test that each deterministic query matches its reference SQL in columns, types and rows."""

import pytest

from feedmill.catalog import get_named_queries
from feedmill.crosscheck import statement
from tests.support import assert_same_rows, run_sql, running_ahead, selected_names

QUERIES = get_named_queries()

# Approximations, samples, repairs and models are tested separately.
NONDETERMINISTIC_QUERIES = {
    "approx_best_sellers",
    "approx_order_value_quantiles",
    "approx_unique_buyers",
    "bronze_feed_preview",
    "corrupt_record_repairs",
    "customer_churn_scores",
    "customer_segments",
    "delivery_anomaly_scores",
    "missing_category_fill",
    "missing_price_estimates",
    "product_demand_forecast",
    "product_recommendations",
    "recoverable_revenue",
    "rejected_value_repairs",
    "sales_audit_sample",
}

# Queries whose reference SQL has a different name: query -> (SQL name, columns to ignore).
RENAMED = {
    "bronze_sales_ingest": ("delivered_sales", ["_ingested_at"]),
    "bronze_inventory_ingest": ("delivered_inventory", ["_ingested_at"]),
    "bronze_customers_ingest": ("delivered_customers", ["_ingested_at"]),
    "full_refresh_resume": ("refreshed_tables", []),
    "incremental_refresh": ("full_refresh", []),
    "stream_bronze_ingest": ("delivered_sales", ["_ingested_at"]),
    "stream_sales_dedup": ("logical_sales", ["sale_id", "store_id"]),
    "stream_daily_revenue": ("gold_daily_revenue", []),
    "stream_product_performance": ("gold_product_performance", []),
    "stream_customer_summary": ("customer_spend", []),
    "stream_low_stock": ("low_stock", []),
    "stream_feed_quality_windows": ("feed_quality_windows", []),
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    names = selected_names(request)
    selected = {name: query for name, query in QUERIES.items() if name in names}
    with running_ahead(spark, selected, data_dir) as futures:
        yield futures


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in NONDETERMINISTIC_QUERIES]
)
def test_query_matches_sql(results, data_dir, name):
    sql_name, ignored_columns = RENAMED.get(name, (name, []))
    actual = results[name].result()
    expected = run_sql(data_dir, statement(sql_name))
    assert actual.column_names == expected.column_names
    assert_same_rows(
        actual.drop_columns(ignored_columns), expected.drop_columns(ignored_columns)
    )
