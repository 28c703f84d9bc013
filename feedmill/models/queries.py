"""Named queries for the models. Those that support backtesting hold out the latest period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedmill.analytics.customers import compute_rfm_metrics
from feedmill.dataset import PERIOD_END, open_dataset
from feedmill.models import (
    categories,
    churn,
    deliveries,
    demand,
    prices,
    recommendations,
    revenue_trend,
    segments,
)
from feedmill.plans.silver import SALE_KEY
from feedmill.sources.feeds import SALES

# Eighteen months.
TREND_HISTORY_DAYS = 547


def revenue_trend_forecast(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Forecast each store's next four weeks of revenue from its trend and weekly seasonality."""
    sales = open_dataset(spark, data_dir).valid_sales()
    return revenue_trend.forecast_stores(
        sales, _window_start_date(TREND_HISTORY_DAYS, as_of), as_of
    )


def product_demand_forecast(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Return each product's forecast and actual units for the latest four weeks."""
    sales = open_dataset(spark, data_dir).valid_sales()
    return demand.forecast_demand(sales, _window_start_date(demand.PERIOD_DAYS, as_of))


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    sales = open_dataset(spark, data_dir).valid_sales()
    return segments.segment_buyers(compute_rfm_metrics(sales, as_of))


def customer_churn_scores(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Return each customer's predicted and actual churn for the latest quarter."""
    sales = open_dataset(spark, data_dir).valid_sales()
    return churn.predict_churn(sales, _window_start_date(churn.QUARTER_DAYS, as_of))


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Recommend ten unpurchased products per customer, as of the start of the latest quarter."""
    sales = open_dataset(spark, data_dir).valid_sales()
    return recommendations.recommend(
        sales, _window_start_date(churn.QUARTER_DAYS, as_of)
    )


def missing_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category predicted from each product's name alongside the vendor's category."""
    return categories.predict_categories(open_dataset(spark, data_dir).inventory())


def missing_price_estimates(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Impute missing sale prices, holding out the latest month's known prices for evaluation."""
    dataset = open_dataset(spark, data_dir)
    sales = dataset.reusable(dataset.sales().select(*SALE_KEY))
    return prices.estimate_prices(sales, as_of.replace(day=1), as_of)


def delivery_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sales file against its vendor's baseline and report the most anomalous signal."""
    return deliveries.score_deliveries(open_dataset(spark, data_dir).raw(SALES))


def _window_start_date(days: int, end_date: date) -> date:
    return end_date - timedelta(days - 1)
