"""Schema definitions for the three vendor feeds."""

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"
CORRUPT_RECORD = "_corrupt_record"


@dataclass(frozen=True)
class Feed:
    """A vendor feed definition: its columns and accepted date formats."""

    name: str
    columns: tuple[str, ...]
    date_column: str
    date_patterns: tuple[str, ...]

    @property
    def table(self) -> str:
        """The name of the feed's Bronze table."""
        return f"raw_{self.name}"

    @property
    def flat_file(self) -> str:
        """The file name used when the whole feed is delivered as a single file."""
        return f"{self.name}.csv"

    @property
    def bronze_schema(self) -> StructType:
        """The Bronze schema: vendor columns as strings to avoid data loss, plus audit columns."""
        string_fields = [
            StructField(name, StringType()) for name in (*self.columns, CORRUPT_RECORD)
        ]
        return (
            StructType(string_fields)
            .add(INGESTED_AT, "timestamp_ntz")
            .add(SOURCE_FILE, "string")
        )

    @property
    def schema(self) -> StructType:
        """The schema read by downstream layers: Bronze without the corrupt record column."""
        return StructType(
            [field for field in self.bronze_schema if field.name != CORRUPT_RECORD]
        )


SALES = Feed(
    name="sales",
    columns=(
        "sale_id",
        "product_id",
        "customer_id",
        "sale_date",
        "quantity",
        "unit_price",
        "store_id",
        "notes",
    ),
    date_column="sale_date",
    date_patterns=("yyyy-MM-dd", "MM/dd/yyyy", "MMM dd yyyy", "yyyy/MM/dd"),
)

INVENTORY = Feed(
    name="inventory",
    columns=(
        "product_id",
        "product_name",
        "category",
        "stock_qty",
        "reorder_level",
        "unit_cost",
        "last_updated",
        "supplier",
    ),
    date_column="last_updated",
    date_patterns=("yyyy-MM-dd", "MM/dd/yyyy", "MMM d yyyy"),
)

CUSTOMERS = Feed(
    name="customers",
    columns=(
        "customer_id",
        "full_name",
        "email",
        "phone",
        "city",
        "signup_date",
        "loyalty_tier",
    ),
    date_column="signup_date",
    date_patterns=("yyyy-MM-dd",),
)

FEEDS = (SALES, INVENTORY, CUSTOMERS)
