"""Entity resolution for customers and suppliers without pairwise comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnull,
    left,
    length,
    lit,
    lower,
    min_by,
    sequence,
    struct,
    substr,
    when,
)

from feedmill.functions.numbers import null_as_zero
from feedmill.operators.components import assign_group_ids
from feedmill.operators.joins import look_up, union_by_name
from feedmill.operators.survivors import latest_first
from feedmill.plans.silver import UNKNOWN_SUPPLIER, current_customers
from feedmill.sources.feeds import INGESTED_AT
from feedmill.storage.scratch import materialize

# Emails shared by more accounts than this are placeholders, unusable for matching or contact.
MAX_ACCOUNTS_PER_EMAIL = 20

# Phone numbers made of a single repeated digit, such as 000-0000, are placeholders.
PLACEHOLDER_PHONE_REGEX = r"\A([0-9])(?:\1|-)*+\z"

IDENTIFYING_COLUMNS = ("customer_id", "customer_name", "email", "phone")
MASTER_ATTRIBUTES = ("customer_name", "email", "phone", "city", "loyalty_tier")


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster accounts linked transitively by a shared email, or a shared phone and name."""
    clusters = _assign_cluster_ids(materialize(customers.select(*IDENTIFYING_COLUMNS)))
    cluster_sizes = clusters.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return look_up(clusters, cluster_sizes, ["cluster_id"])


def build_master_records(records: DataFrame, customer_totals: DataFrame) -> DataFrame:
    """Build one row per identity cluster from all Silver ``records`` and Gold ``customer_totals``.

    Unlike ``current_customers``, which keeps whole records, survivorship is per attribute: each
    takes the latest known value across the cluster's accounts, so a missing value never overwrites
    an earlier one. Blanks and placeholder emails and phone numbers are treated as missing.
    """

    def get_latest_non_blank(col_name: str) -> Column:
        candidate = struct(latest_first(INGESTED_AT), col(col_name).alias("value"))
        return F.min(when(col(col_name).rlike(r"[^\s\p{Z}]"), candidate)).alias(
            col_name
        )

    accounts = materialize(current_customers(records).select(*IDENTIFYING_COLUMNS))
    account_attributes = (
        look_up(records, materialize(_find_placeholder_emails(accounts)), ["email"])
        .withColumn("email", when(isnull("holders"), col("email")))
        .withColumn(
            "phone", when(~col("phone").rlike(PLACEHOLDER_PHONE_REGEX), col("phone"))
        )
        .groupBy("customer_id")
        .agg(
            *map(get_latest_non_blank, MASTER_ATTRIBUTES),
            F.min("signup_date").alias("signup_date"),
        )
    )
    return (
        account_attributes.join(_assign_cluster_ids(accounts), "customer_id")
        .join(customer_totals, "customer_id", "left")
        .groupBy("cluster_id")
        .agg(
            count("*").alias("accounts"),
            *(
                F.min(col_name)["value"].alias(col_name)
                for col_name in MASTER_ATTRIBUTES
            ),
            F.min("signup_date").alias("first_signup"),
            null_as_zero(F.sum("total_orders")).alias("total_orders"),
            F.sum("total_spend").alias("total_spend"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )


def cluster_supplier_names(stock_reports: DataFrame) -> DataFrame:
    """Cluster supplier names transitively at edit distance 1, using the most common as standard."""
    reports_with_supplier = stock_reports.filter(col("supplier") != UNKNOWN_SUPPLIER)
    spellings = materialize(
        reports_with_supplier.groupBy("supplier").agg(count("*").alias("report_rows"))
    )
    clustered = assign_group_ids(
        spellings, "supplier", _build_fuzzy_join_keys(spellings)
    )
    groups = clustered.groupBy("group_id").agg(
        min_by("supplier", struct(-col("report_rows"), "supplier")).alias(
            "standard_name"
        ),
        count("*").alias("group_spellings"),
    )
    return look_up(clustered, groups, ["group_id"]).drop("group_id")


def _find_placeholder_emails(accounts: DataFrame) -> DataFrame:
    email_counts = (
        accounts.dropna(subset="email")
        .groupBy("email")
        .agg(count("*").alias("holders"))
    )
    return email_counts.filter(col("holders") > MAX_ACCOUNTS_PER_EMAIL)


def _assign_cluster_ids(accounts: DataFrame) -> DataFrame:
    with_email = accounts.dropna(subset="email")
    with_email = look_up(
        with_email, _find_placeholder_emails(accounts), ["email"], "anti"
    )
    with_phone = accounts.dropna(subset=["phone", "customer_name"])
    match_keys = [
        with_email.select("customer_id", array("email").alias("key")),
        with_phone.select("customer_id", array("phone", "customer_name").alias("key")),
    ]
    clustered = assign_group_ids(accounts, "customer_id", union_by_name(match_keys))
    return clustered.select("customer_id", col("group_id").alias("cluster_id"))


def _build_fuzzy_join_keys(spellings: DataFrame) -> DataFrame:
    """Build join keys that two spellings share iff their case-insensitive edit distance is <= 1.

    Each key is the prefix and suffix around a gap of zero or one characters. Two one-character
    gaps match a substitution, and one gap of each width matches an insertion or deletion.
    """
    name = lower("supplier")
    gap_offset = col("at")
    suffix = substr(name, gap_offset + col("width") + 1)
    return (
        spellings.withColumn("width", explode(lit([0, 1])))
        .withColumn("at", explode(sequence(lit(0), length(name) - col("width"))))
        .select("supplier", array(left(name, gap_offset), suffix).alias("key"))
    )
