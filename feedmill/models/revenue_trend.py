"""Forecast each store's revenue using a linear trend with weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, explode, lit, when

from feedmill.functions.numbers import null_as_zero


def forecast_stores(
    sales: DataFrame, start: date, end: date, horizon_days: int = 28
) -> DataFrame:
    """Fit each store's daily revenue from ``start`` through ``end`` and forecast ``horizon_days``.

    The model is least squares with a shared slope and one intercept per weekday; days without
    sales count as 0. The solution is linear in revenue: the slope weights each day by its offset
    from the midpoint of all dates on the same weekday. Fitting therefore takes one aggregation.
    """
    days = range((end - start).days + 1)
    if len(days) < 14:
        raise ValueError("a trend with a weekly pattern needs at least two weeks")
    days_by_weekday = [days[weekday::7] for weekday in range(7)]
    # Offsets are doubled so that they stay integers, which keeps the weighted sums exact.
    doubled_midpoints = [indices[0] + indices[-1] for indices in days_by_weekday]
    slope_denominator = (
        sum((2 * day - doubled_midpoints[day % 7]) ** 2 for day in days) / 2
    )

    def day_index(date_column: str) -> Column:
        return datediff(date_column, lit(start))

    def doubled_offset(date_column: str) -> Column:
        return (
            2 * day_index(date_column)
            - lit(doubled_midpoints)[day_index(date_column) % 7]
        )

    def sum_or_zero(amount: Column) -> Column:
        return null_as_zero(F.sum(amount)).cast("double")

    revenue = col("line_revenue")
    weekday_means = (
        sum_or_zero(when(day_index("sale_date") % 7 == weekday, revenue)) / len(indices)
        for weekday, indices in enumerate(days_by_weekday)
    )
    models = (
        sales.filter(col("sale_date").between(start, end))
        .groupBy("store_id")
        .agg(
            (
                sum_or_zero(revenue * doubled_offset("sale_date")) / slope_denominator
            ).alias("daily_trend"),
            array(*weekday_means).alias("levels"),
        )
    )
    forecast_dates = lit([end + timedelta(step + 1) for step in range(horizon_days)])
    weekday_mean = col("levels")[day_index("forecast_date") % 7]
    forecast = weekday_mean + col("daily_trend") * doubled_offset("forecast_date") / 2
    return models.withColumn("forecast_date", explode(forecast_dates)).select(
        "store_id", "forecast_date", forecast.alias("forecast_revenue"), "daily_trend"
    )
