"""Silver: typed, standardised and deduplicated rows. Invalid rows are flagged, never dropped."""

from collections.abc import Mapping
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from feedmill.functions import text
from feedmill.functions.dates import parse_date
from feedmill.functions.numbers import AMOUNT_TYPE, read_integer, read_price
from feedmill.functions.projection import evaluate_once
from feedmill.operators.joins import union_by_name
from feedmill.operators.survivors import (
    group_by_wide_key,
    keep_first_per_key,
    latest_first,
    smallest_first,
)
from feedmill.session import scale_shuffle_partitions
from feedmill.sources.feeds import (
    CUSTOMERS,
    INGESTED_AT,
    INVENTORY,
    SALES,
    SOURCE_FILE,
    Feed,
)
from feedmill.storage.lakehouse import Namespace
from feedmill.storage.partitioning import day_partition_expr, hash_bucket_expr
from feedmill.storage.table import Tags

UNKNOWN_SUPPLIER = "Unknown"

# Vendors resend sales under new ids, so sales are deduplicated on this natural key.
SALE_KEY = ("product_id", "customer_id", "sale_date", "quantity", "unit_price")
SALE_DETAILS = ("sale_id", INGESTED_AT, SOURCE_FILE, "store_id")
REPORT_DETAILS = (
    "product_name",
    "category",
    "stock_qty",
    "reorder_level",
    "unit_cost",
    "supplier",
)
CUSTOMER_DETAILS = (
    "customer_name",
    "email",
    "city",
    "signup_date",
    "loyalty_tier",
    "phone",
)

SALES_COLUMNS = (
    "sale_id",
    "product_id",
    "customer_id",
    "quantity",
    "unit_price",
    "store_id",
    INGESTED_AT,
    SOURCE_FILE,
    "sale_date",
    "has_null_customer",
    "has_null_price",
    "is_valid_record",
    "line_revenue",
)

# The flag column counted for each table in the build report.
FLAG_COLUMNS = {
    SALES: "is_valid_record",
    INVENTORY: "is_low_stock",
    CUSTOMERS: "has_full_contact",
}

# Column parsers per feed, excluding the date column. Unparseable values become null.
VALUE_PARSERS = {
    SALES: {"quantity": read_integer, "unit_price": read_price},
    INVENTORY: {
        "stock_qty": read_integer,
        "reorder_level": read_integer,
        "unit_cost": read_price,
    },
    CUSTOMERS: {"email": text.email_address, "phone": text.local_phone},
}


@cache
def checked_values(feed: Feed) -> Mapping[str, Column]:
    """Map each feed column that can fail parsing to its parse expression."""
    parsed = {name: parser(col(name)) for name, parser in VALUE_PARSERS[feed].items()}
    return {
        **parsed,
        feed.date_column: parse_date(col(feed.date_column), feed.date_patterns),
    }


def clean_sales(raw: DataFrame) -> DataFrame:
    """Parse and standardise every Bronze sales row."""
    parsed = evaluate_once(
        product_id=text.product_code("product_id"), **checked_values(SALES)
    )
    return raw.select(*SALE_DETAILS, "customer_id", parsed)


def flag_sales(cleaned: DataFrame) -> DataFrame:
    """Add data quality flags, and line revenue for sales with a customer, price and date."""
    has_null_customer = isnull("customer_id")
    has_null_price = isnull("unit_price")
    is_valid = ~(has_null_customer | has_null_price | isnull("sale_date"))
    return cleaned.withColumns(
        {
            "has_null_customer": has_null_customer,
            "has_null_price": has_null_price,
            "is_valid_record": is_valid,
            "line_revenue": when(is_valid, col("quantity") * col("unit_price")).cast(
                AMOUNT_TYPE
            ),
        }
    )


def sale_dedup_order() -> Column:
    """Return the sort key for duplicate sales: smallest id (nulls first), then earliest load."""
    return struct(*SALE_DETAILS)


def distinct_sales(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate sales into the Silver columns plus ``copies`` and ``transactions``.

    ``copies`` is the number of input rows for the sale. ``transactions`` is 1 if the retained row
    has an id and 0 otherwise. It is aggregated separately, so a job that needs no other column of
    the retained row gets a hash aggregation on the key instead of a sort of full rows.
    """
    return deduplicate_sales(clean_sales(raw))


def deduplicate_sales(cleaned: DataFrame) -> DataFrame:
    """Deduplicate already cleaned sales; see ``distinct_sales`` for the output columns."""
    aggregated = group_by_wide_key(cleaned, SALE_KEY, "sale_date").agg(
        F.min(sale_dedup_order()).alias("survivor"),
        count("*").alias("copies"),
        F.min(_transaction_indicator()).alias("transactions"),
    )
    return flag_sales(
        aggregated.select(*SALE_KEY, "survivor.*", "copies", "transactions")
    )


def sales(raw: DataFrame) -> DataFrame:
    """Build Silver sales: one row per sale with quality flags, including invalid sales."""
    return distinct_sales(raw).select(*SALES_COLUMNS)


def valid_sales(silver_sales: DataFrame) -> DataFrame:
    """Return valid sales for business metrics, with ``transactions`` as in ``distinct_sales``."""
    return silver_sales.filter("is_valid_record").withColumn(
        "transactions", _transaction_indicator()
    )


def filter_purchases(valid_df: DataFrame) -> DataFrame:
    """Keep valid sales with a product id and a positive quantity, which excludes returns."""
    return valid_df.filter(isnotnull("product_id") & (col("quantity") > 0))


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Parse and standardise every Bronze stock report, and flag low stock."""
    cleaned = raw.select(
        "product_id",
        trim("product_name").alias("product_name"),
        text.title_case(trim("category")).alias("category"),
        text.trim_or_default("supplier", UNKNOWN_SUPPLIER).alias("supplier"),
        INGESTED_AT,
        *(expr.alias(name) for name, expr in checked_values(INVENTORY).items()),
    )
    is_low_stock = col("stock_qty") <= col("reorder_level")
    return cleaned.select(
        "product_id",
        *REPORT_DETAILS,
        INGESTED_AT,
        "last_updated",
        is_low_stock.alias("is_low_stock"),
    )


def report_dedup_order() -> Column:
    """Return the sort key for a product's reports: latest ``last_updated``, then latest load."""
    tiebreakers = map(smallest_first, REPORT_DETAILS)
    return struct(latest_first("last_updated"), latest_first(INGESTED_AT), *tiebreakers)


def inventory(raw: DataFrame) -> DataFrame:
    """Build Silver inventory: the latest report per product id. Ids are not normalised."""
    return keep_first_per_key(
        clean_inventory(raw), ["product_id"], report_dedup_order()
    )


def daily_reports(reports: DataFrame, measure: str) -> DataFrame:
    """Return one non-null ``measure`` per product and day: latest load, then smallest value."""
    key = ["product_id", "last_updated"]
    non_null = reports.select(*key, measure, INGESTED_AT).dropna()
    return keep_first_per_key(
        non_null, key, struct(latest_first(INGESTED_AT), measure)
    ).drop(INGESTED_AT)


def customers(raw: DataFrame) -> DataFrame:
    """Build Silver customers: every record, with standardised names and contact details."""
    parsed = checked_values(CUSTOMERS)
    cleaned = raw.select(
        "customer_id",
        text.title_case(trim("full_name")).alias("customer_name"),
        parsed["email"].alias("email"),
        "city",
        parsed["signup_date"].alias("signup_date"),
        text.title_case("loyalty_tier").alias("loyalty_tier"),
        INGESTED_AT,
        parsed["phone"].alias("phone"),
    )
    return cleaned.withColumn(
        "has_full_contact", isnotnull("email") & isnotnull("phone")
    )


def customer_dedup_order() -> Column:
    """Return the sort key for a customer's records: latest load first."""
    return struct(latest_first(INGESTED_AT), *map(smallest_first, CUSTOMER_DETAILS))


def current_customers(silver_customers: DataFrame) -> DataFrame:
    """Return the latest full record for each non-null customer id."""
    with_id = silver_customers.dropna(subset="customer_id")
    return keep_first_per_key(with_id, ["customer_id"], customer_dedup_order())


def partitioning(spark: SparkSession) -> dict[str, str]:
    """Return the partition expressions: sales by day, inventory by product id hash bucket.

    Customer records are append-only, so that table is not partitioned.
    """
    return {
        SALES.name: day_partition_expr(spark, "sale_date"),
        INVENTORY.name: hash_bucket_expr(spark, ["product_id"]),
    }


def rebuild(
    bronze: Mapping[Feed, DataFrame], silver: Namespace, tags: Tags | None = None
) -> None:
    """Overwrite the Silver table of each given feed."""
    transforms = {SALES: sales, INVENTORY: inventory, CUSTOMERS: customers}

    def build_table(feed: Feed) -> DataFrame:
        df = transforms[feed](bronze[feed])
        # Customer records are not deduplicated, so there is no shuffle to scale.
        return df if feed == CUSTOMERS else scale_shuffle_partitions(df, bronze[feed])

    builders = {feed.name: partial(build_table, feed) for feed in bronze}
    silver.rebuild(builders, tags, partitioning(silver.spark))


def build_layer(
    bronze: Mapping[Feed, DataFrame], silver: Namespace, tags: Tags | None = None
) -> DataFrame:
    """Rebuild the three Silver tables and report their input, output and flagged row counts."""
    rebuild(bronze, silver, tags)

    def count_rows(feed: Feed) -> DataFrame:
        input_rows = bronze[feed].select(lit(True).alias("read"))
        output_rows = silver.read(feed.name).select(
            lit(True).alias("stored"), FLAG_COLUMNS[feed]
        )
        return union_by_name([input_rows, output_rows]).select(
            lit(feed.name).alias("table_name"),
            count("read").alias("rows_in"),
            count("stored").alias("rows_out"),
            count_if(FLAG_COLUMNS[feed]).alias("rows_flagged"),
        )

    return union_by_name(map(count_rows, FLAG_COLUMNS))


def _transaction_indicator() -> Column:
    return isnotnull("sale_id").cast("int")
