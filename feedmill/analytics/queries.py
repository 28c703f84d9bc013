"""Business reports exposed as named queries over a dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedmill.analytics import (
    baskets,
    customers,
    matching,
    products,
    revenue,
    sketches,
    stock,
)
from feedmill.dataset import PERIOD_END, open_dataset
from feedmill.plans import gold, history
from feedmill.sources.feeds import SALES
from feedmill.storage.lakehouse import Lakehouse


def revenue_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue change between consecutive trading days."""
    return revenue.compute_day_over_day(open_dataset(spark, data_dir).daily_revenue())


def store_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per store with rolling 7-day, prior 7-day and month-to-date totals."""
    return revenue.compute_store_trend(open_dataset(spark, data_dir).valid_sales())


def store_visit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count, average visit value and repeat customer rate per store."""
    return revenue.summarize_store_visits(open_dataset(spark, data_dir).valid_sales())


def revenue_bridge(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Split each category's monthly revenue change into volume, price, range and returns."""
    dataset = open_dataset(spark, data_dir)
    return revenue.compute_monthly_bridge(
        dataset.valid_sales(), dataset.inventory(), as_of
    )


def revenue_cube(
    spark: SparkSession, data_dir: str, into: Lakehouse | None = None
) -> DataFrame:
    """Write and return a Gold table of revenue by month, category and store, with all subtotals."""
    dataset = open_dataset(spark, data_dir)
    cube = revenue.cube(dataset.valid_sales(), dataset.inventory())
    return (into or Lakehouse.temporary(spark)).gold.store("revenue_cube", cube)


def product_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue within their category and overall."""
    dataset = open_dataset(spark, data_dir)
    totals = gold.product_totals(dataset.valid_sales())
    return products.rank_by_revenue(
        gold.product_performance(totals, dataset.inventory())
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to products by cumulative revenue share."""
    return products.assign_abc_classes(
        gold.product_totals(open_dataset(spark, data_dir).valid_sales())
    )


def margin_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly gross profit per product using the unit cost as of each sale date."""
    dataset = open_dataset(spark, data_dir)
    return products.compute_margin_at_sale_time(
        dataset.valid_sales(), dataset.stock_reports()
    )


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize return volume, days to return and units with no matching purchase per product."""
    return products.summarize_returns(open_dataset(spark, data_dir).valid_sales())


def supplier_reorder_list(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """List products to reorder from each supplier, with stock cover and shortfall cost."""
    dataset = open_dataset(spark, data_dir)
    return stock.build_reorder_list(dataset.valid_sales(), dataset.inventory(), as_of)


def reorder_level_review(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Identify reorder levels that are too low or too high for the latest quarter's demand."""
    dataset = open_dataset(spark, data_dir)
    return stock.review_reorder_levels(
        dataset.valid_sales(), dataset.inventory(), as_of
    )


def dead_stock(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Return in-stock products that have not sold for 90 days, with their inventory value."""
    dataset = open_dataset(spark, data_dir)
    return stock.find_dead_stock(dataset.valid_sales(), dataset.inventory(), as_of)


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's reported stockout periods and the sales recorded during them."""
    dataset = open_dataset(spark, data_dir)
    return stock.find_stockout_periods(dataset.valid_sales(), dataset.stock_reports())


def stock_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the implied deliveries and losses between consecutive stock counts."""
    dataset = open_dataset(spark, data_dir)
    return stock.reconcile_stock_counts(dataset.valid_sales(), dataset.stock_reports())


def month_end_stock_value(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Return month-end units in stock and inventory value per category."""
    return stock.compute_month_end_value(
        open_dataset(spark, data_dir).stock_reports(), as_of
    )


def loyalty_tier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, buyers and spend by current loyalty tier."""
    dataset = open_dataset(spark, data_dir)
    return customers.summarize_by_tier(
        dataset.valid_sales(), dataset.current_customers()
    )


def tier_revenue_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly buyers and revenue by loyalty tier as of the sale date."""
    dataset = open_dataset(spark, data_dir)
    return customers.compute_monthly_tier_revenue(
        dataset.valid_sales(), history.tier_history(dataset.customers())
    )


def best_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by total spend, with their current contact details."""
    dataset = open_dataset(spark, data_dir)
    return customers.get_top_spenders(
        dataset.valid_sales(), dataset.current_customers()
    )


def contact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per city with an email, a phone number or both."""
    return customers.compute_contact_coverage(
        open_dataset(spark, data_dir).current_customers()
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        open_dataset(spark, data_dir).valid_sales(), as_of
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly active customers, revenue and retention for each signup cohort."""
    dataset = open_dataset(spark, data_dir)
    return customers.compute_cohort_retention(
        dataset.valid_sales(), dataset.current_customers()
    )


def customer_lifecycle(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Return monthly counts and revenue for new, retained, won-back and lapsed buyers."""
    return customers.summarize_lifecycle_stages(
        open_dataset(spark, data_dir).valid_sales(), as_of
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that are frequently bought together, with their lift."""
    return baskets.find_frequent_pairs(open_dataset(spark, data_dir).valid_sales())


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets as candidates for product bundles."""
    return baskets.find_frequent_itemsets(open_dataset(spark, data_dir).valid_sales())


def approx_unique_buyers(
    spark: SparkSession, data_dir: str, into: Lakehouse | None = None
) -> DataFrame:
    """Store daily sketches and estimate distinct buyers and products per day, month and overall."""
    daily_sketches = sketches.daily_sketches(
        open_dataset(spark, data_dir).valid_sales()
    )
    stored_sketches = (into or Lakehouse.temporary(spark)).gold.store(
        "daily_sketches", daily_sketches
    )
    return sketches.estimate_distinct_counts(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month."""
    dataset = open_dataset(spark, data_dir)
    order_values = dataset.reusable(
        dataset.valid_sales().select("sale_date", "line_revenue")
    )
    return sketches.estimate_order_value_quantiles(order_values)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent products in the Bronze sales feed, before deduplication."""
    return sketches.find_heavy_hitter_products(open_dataset(spark, data_dir).raw(SALES))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that belong to the same person using shared contact details."""
    return matching.build_identity_clusters(
        open_dataset(spark, data_dir).current_customers()
    )


def customer_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per person, with the latest known attributes and spend across accounts."""
    dataset = open_dataset(spark, data_dir)
    return matching.build_master_records(
        dataset.customers(), gold.customer_totals(dataset.valid_sales())
    )


def supplier_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each supplier's name variants, including typos, to a standard name."""
    return matching.cluster_supplier_names(
        open_dataset(spark, data_dir).stock_reports()
    )
