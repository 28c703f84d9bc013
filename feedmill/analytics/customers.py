"""Customer segmentation, value and retention analytics.

``customers`` holds one current record per customer, as returned by ``silver.current_customers``.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc,
    call_function,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    inline,
    isnull,
    lag,
    lead,
    lit,
    months_between,
    row_number,
    struct,
    to_date,
    when,
)

from feedmill.functions.dates import truncate_to_month
from feedmill.functions.numbers import (
    AMOUNT_TYPE,
    null_as_zero,
    safe_divide,
    rounded_ratio,
)
from feedmill.operators.ranking import Ranking, count_preceding_rows
from feedmill.operators.survivors import keep_first_per_key, latest_first
from feedmill.operators.timelines import join_as_of
from feedmill.plans import gold
from feedmill.storage.scratch import materialize

RFM_LEVELS = 5


def summarize_by_tier(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customers, buyers, orders and spend by current loyalty tier."""
    metrics = gold.metric_aggregates(["total_orders", "total_spend", "priced_lines"])
    buyer_totals = sales.groupBy("customer_id").agg(*metrics)
    spend = F.sum("total_spend")
    return (
        customers.join(buyer_totals, "customer_id", "left")
        .groupBy("loyalty_tier")
        .agg(
            F.count("*").alias("customers"),
            F.count("priced_lines").alias("buyers"),
            null_as_zero(F.sum("total_orders")).alias("total_orders"),
            spend.alias("total_spend"),
            rounded_ratio(spend, F.sum("priced_lines"), 2)
            .cast(AMOUNT_TYPE)
            .alias("avg_order_value"),
        )
    )


def compute_monthly_tier_revenue(
    sales: DataFrame, tier_history: DataFrame
) -> DataFrame:
    """Aggregate monthly buyers and revenue by loyalty tier as of the sale date.

    Attributing all past sales to the current tier would overstate the upper tiers. A tier is
    effective from its load date; sales before a customer's first record have a null tier.
    """
    tier_changes = tier_history.withColumn("sale_date", to_date("valid_from"))
    daily_tiers = keep_first_per_key(
        tier_changes, ["customer_id", "sale_date"], latest_first("valid_from")
    )
    daily_sales = sales.groupBy("customer_id", "sale_date").agg(
        F.count("*").alias("lines"), F.sum("line_revenue").alias("revenue")
    )
    tier_lookup = daily_tiers.select("customer_id", "sale_date", "loyalty_tier")
    return (
        join_as_of(daily_sales, tier_lookup, ["customer_id"], "sale_date")
        .groupBy(truncate_to_month("sale_date").alias("sale_month"), "loyalty_tier")
        .agg(
            count_distinct("customer_id").alias("buyers"),
            F.sum("lines").alias("sale_rows"),
            F.sum("revenue").alias("total_revenue"),
        )
    )


def get_top_spenders(
    sales: DataFrame, customers: DataFrame, count: int = 100
) -> DataFrame:
    """Return the top ``count`` known customers by total spend, with their contact details."""
    sort_order = [desc("total_spend"), asc("customer_id")]
    spenders = gold.customer_totals(sales).dropna(subset="total_spend")
    top_spenders = (
        customers.join(spenders, "customer_id").orderBy(sort_order).limit(count)
    )
    return top_spenders.select(
        row_number().over(Window.orderBy(sort_order)).alias("spend_rank"),
        "customer_id",
        "customer_name",
        "loyalty_tier",
        "email",
        "phone",
        "total_orders",
        "total_spend",
        "last_purchase",
    )


def compute_contact_coverage(customers: DataFrame) -> DataFrame:
    """Count customers per city with an email, a phone number, both or neither."""
    full_contact_count = count_if("has_full_contact")
    return customers.groupBy("city").agg(
        F.count("*").alias("customers"),
        F.count("email").alias("with_email"),
        F.count("phone").alias("with_phone"),
        full_contact_count.alias("full_contact"),
        count_if(isnull("email") & isnull("phone")).alias("unreachable"),
        safe_divide(full_contact_count, F.count("*")).alias("full_contact_share"),
    )


def compute_rfm_metrics(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute ``recency_days``, ``purchase_days`` and ``total_spend`` per buyer as of a date."""
    return (
        sales.filter(col("sale_date") <= as_of)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("sale_date")).alias("recency_days"),
            count_distinct("sale_date").alias("purchase_days"),
            null_as_zero(F.sum("line_revenue")).alias("total_spend"),
        )
    )


def compute_rfm_scores(sales: DataFrame, as_of: date) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5 by the exact share of lower-ranked buyers."""
    rfm_metrics = materialize(compute_rfm_metrics(sales, as_of))
    rankings = {
        "r_score": Ranking(-col("recency_days")),
        "f_score": Ranking(col("purchase_days")),
        "m_score": Ranking(col("total_spend")),
    }
    buyer_count = lit(rfm_metrics.count())
    scores = {
        name: (call_function("div", RFM_LEVELS * col(name), buyer_count) + 1).cast(
            "int"
        )
        for name in rankings
    }
    return count_preceding_rows(rfm_metrics, rankings).withColumns(scores)


def compute_cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers, revenue and retention by signup cohort and months since signup."""
    cohort_members = customers.dropna(subset="signup_date").select(
        "customer_id", truncate_to_month("signup_date").alias("cohort_month")
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    months_since_signup = months_between("sale_month", "cohort_month").cast("int")
    activity = (
        sales.groupBy("customer_id", truncate_to_month("sale_date").alias("sale_month"))
        .agg(F.sum("line_revenue").alias("revenue"))
        .join(cohort_members, "customer_id")
        .filter(col("sale_month") >= col("cohort_month"))
        .groupBy("cohort_month", months_since_signup.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "revenue",
        safe_divide(col("active_customers"), col("cohort_size")).alias("retention"),
    )


def summarize_lifecycle_stages(sales: DataFrame, as_of: date) -> DataFrame:
    """Aggregate monthly buyers and revenue by lifecycle ``stage`` for growth accounting.

    A buyer is "new" in their first month, "retained" if they also bought the previous month, and
    otherwise "won back". Those active in the previous month but not the current one are "lapsed",
    with the previous month's spend as ``revenue``. The window input has one row per buyer and month.
    """
    month = col("sale_month")
    customer_window = Window.partitionBy("customer_id").orderBy(month)
    prev_active_month = lag(month).over(customer_window)
    next_active_month = lead(month).over(customer_window)
    stage = (
        when(prev_active_month.isNull(), "new")
        .when(prev_active_month == add_months(month, -1), "retained")
        .otherwise("won back")
    )
    lapsed_entry = struct(
        add_months(month, 1).alias("sale_month"), lit("lapsed").alias("stage")
    )
    stage_entries = array(struct(month, "stage"), when(~col("stays"), lapsed_entry))
    return (
        sales.filter(col("sale_date") <= as_of)
        .groupBy("customer_id", truncate_to_month("sale_date").alias("sale_month"))
        .agg(F.sum("line_revenue").alias("revenue"))
        .withColumns(
            {
                "stage": stage,
                "stays": next_active_month.eqNullSafe(add_months(month, 1)),
            }
        )
        .select(inline(stage_entries), "revenue")
        .filter(month <= as_of)
        .groupBy("sale_month", "stage")
        .agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    )
