"""The shop data model: raw table schemas, keys, redundant columns and dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.operators.cleaning import parse_utc_timestamps
from tableprep.operators.dimensions import decode_dimensions
from tableprep.operators.integrity import ForeignKey
from tableprep.operators.redundancy import RedundantColumns
from tableprep.sources.postal_files import POSTAL_COLUMNS
from tableprep.sources.store import Release, TableStore
from tableprep.sources.tables import SourceTables, Tables

# Schemas of the raw exports. String columns ending in _at hold timestamps.
SCHEMAS = {
    "distribution_centers": "id bigint, name string",
    "products": (
        "id bigint, cost decimal(14,4), category string, name string, brand string, retail_price decimal(12,2), "
        "department string, sku string, distribution_center_id bigint"
    ),
    "inventory_items": (
        "id bigint, product_id bigint, created_at string, sold_at string, cost decimal(14,4), "
        "product_category string, product_name string, product_brand string, product_retail_price decimal(12,2), "
        "product_department string, product_sku string, product_distribution_center_id bigint"
    ),
    "shop_users": (
        "id bigint, first_name string, last_name string, email string, age int, street_address string, "
        "postal_code string, city string, state string, country string, traffic_source string, created_at string"
    ),
    "shop_orders": (
        "id bigint, user_id bigint, status string, created_at string, returned_at string, shipped_at string, "
        "delivered_at string, num_of_item int"
    ),
    "order_items": (
        "id bigint, order_id bigint, user_id bigint, product_id bigint, inventory_item_id bigint, status string, "
        "created_at string, returned_at string, shipped_at string, delivered_at string, sale_price decimal(12,2)"
    ),
    "web_events": (
        "id bigint, user_id bigint, sequence_number int, session_id string, created_at string, city string, "
        "state string, postal_code string, browser string, traffic_source string, uri string, event_type string"
    ),
    "zip_codes": "column1 string, column2 string, column3 string, column4 string",
    "brand_overrides": "product_id bigint, brand string",
    "product_export_lines": "line_id bigint, batch_no int, line string",
    "order_updates": (
        "update_id bigint, batch_no int, changed_at timestamp_ntz, change_type string, order_id bigint, "
        "user_id bigint, status string, created_at string, returned_at string, shipped_at string, "
        "delivered_at string, num_of_item int"
    ),
}

DIRTY_TABLES = (
    "products",
    "inventory_items",
    "shop_users",
    "shop_orders",
    "order_items",
    "web_events",
)
SOURCE_TABLES = ("distribution_centers", *DIRTY_TABLES)
CLEANING_LOOKUPS = ("zip_codes", "brand_overrides")

PRODUCT_CENTER_FK = ForeignKey(
    "products", "distribution_center_id", "distribution_centers"
)
INVENTORY_PRODUCT_FK = ForeignKey("inventory_items", "product_id", "products")
LINE_ORDER_FK = ForeignKey("order_items", "order_id", "shop_orders")
LINE_USER_FK = ForeignKey("order_items", "user_id", "shop_users")
LINE_PRODUCT_FK = ForeignKey("order_items", "product_id", "products")
LINE_INVENTORY_FK = ForeignKey("order_items", "inventory_item_id", "inventory_items")
EVENT_USER_FK = ForeignKey("web_events", "user_id", "shop_users")
ORDER_USER_FK = ForeignKey("shop_orders", "user_id", "shop_users")
SOURCE_KEYS = (
    PRODUCT_CENTER_FK,
    INVENTORY_PRODUCT_FK,
    LINE_ORDER_FK,
    LINE_USER_FK,
    LINE_PRODUCT_FK,
    LINE_INVENTORY_FK,
    EVENT_USER_FK,
    ORDER_USER_FK,
)

# Composite key of a normalized order line.
LINE_KEY = ("order_id", "product_id")

# When an order has several updates, the one that sorts highest on these columns is the current version.
ORDER_VERSION_COLUMNS = ("changed_at", "update_id")

# Data type for summed prices.
MONEY_TYPE = "decimal(22,2)"

# Costs have four decimal places, so summed margins need the same scale.
MARGIN_TYPE = "decimal(24,4)"

# Order lifecycle timestamps, in their expected chronological sequence.
ORDER_STAGES = ("created_at", "shipped_at", "delivered_at", "returned_at")

# Denormalized columns that duplicate a parent table's values and are dropped during normalization.
REDUNDANT_LINE_ORDER_COLUMNS = RedundantColumns(
    LINE_ORDER_FK,
    {name: name for name in (*ORDER_STAGES, "status", "user_id")},
    ORDER_STAGES,
)
REDUNDANT_LINE_PRICE_COLUMNS = RedundantColumns(
    LINE_PRODUCT_FK, {"sale_price": "retail_price"}
)
REDUNDANT_INVENTORY_PRODUCT_COLUMNS = RedundantColumns(
    INVENTORY_PRODUCT_FK,
    {
        "cost": "cost",
        "product_category": "category",
        "product_name": "name",
        "product_brand": "brand",
        "product_retail_price": "retail_price",
        "product_department": "department",
        "product_sku": "sku",
        "product_distribution_center_id": "distribution_center_id",
    },
)
ALL_REDUNDANT_COLUMNS = (
    REDUNDANT_LINE_ORDER_COLUMNS,
    REDUNDANT_LINE_PRICE_COLUMNS,
    REDUNDANT_INVENTORY_PRODUCT_COLUMNS,
)

# String columns extracted into dimension tables, as {table: {column: dimension}}.
DIMENSION_COLUMNS = {
    "products": {
        "category": "categories",
        "brand": "brands",
        "department": "departments",
    },
    "shop_users": {"traffic_source": "traffic_sources"},
    "web_events": {
        "browser": "browsers",
        "traffic_source": "traffic_sources",
        "event_type": "event_types",
    },
}
DIMENSION_KEYS = tuple(
    ForeignKey(table, f"{column}_id", dimension)
    for table, columns in DIMENSION_COLUMNS.items()
    for column, dimension in columns.items()
)

# Traffic sources that generate visits but no sign-ups, so they don't appear in the users table.
LISTED_TRAFFIC_SOURCES = ("Adwords", "YouTube")

# The country covered by the sales reports, as spelled in the users table.
HOME_COUNTRY = "United States"

PURCHASE_SESSIONS_TABLE = "start_to_end_purchase_events"
SALES_MART_TABLE = "sales_mart"
DECLARED_KEYS_TABLE = "catalog/foreign_keys"


def load_tables(spark: SparkSession, data_dir: str) -> SourceTables | Release:
    """Load the current release in ``data_dir`` if a job has published one, otherwise the raw Parquet tables."""
    return TableStore(spark, data_dir).current() or load_raw_tables(spark, data_dir)


def load_raw_tables(spark: SparkSession, data_dir: str) -> SourceTables:
    """Load the ``<table>.parquet`` files or directories with their declared schemas."""
    return SourceTables(spark, data_dir, SCHEMAS)


def get_declared_keys(tables: SourceTables | Release) -> list[ForeignKey]:
    """Return the foreign keys declared in a release, falling back to the shop's default keys that apply to the tables.

    A key is skipped if a job has since overwritten its table and the column no longer exists.
    """
    if isinstance(tables, SourceTables):
        return list(SOURCE_KEYS)
    keys = [*SOURCE_KEYS, *DIMENSION_KEYS]
    if DECLARED_KEYS_TABLE in tables:
        keys = [ForeignKey(*row) for row in tables[DECLARED_KEYS_TABLE].collect()]
    table_names = {
        table
        for key in keys
        for table in (key.child_table, key.parent_table)
        if table in tables
    }
    existing_columns = {
        (table, column) for table in table_names for column in tables[table].columns
    }
    return [key for key in keys if {key[:2], key[2:]} <= existing_columns]


def get_string_timestamp_columns(df: DataFrame) -> list[str]:
    """Return the names of timestamp columns that are still stored as strings."""
    return [
        name
        for name, data_type in df.dtypes
        if name.endswith("_at") and data_type == "string"
    ]


def with_parsed_timestamps(df: DataFrame) -> DataFrame:
    """Parse all string timestamp columns. Column pruning skips any that a query doesn't use."""
    return parse_utc_timestamps(df, get_string_timestamp_columns(df))


def with_dimension_names(tables: Tables, table: str, *columns: str) -> DataFrame:
    """Return a raw or normalized table with the given dimension columns as strings, decoding ids where needed."""
    encoded_columns = [
        column for column in columns if column not in tables[table].columns
    ]
    return decode_dimensions(
        tables[table],
        {
            column: tables[DIMENSION_COLUMNS[table][column]]
            for column in encoded_columns
        },
    )


def get_order_lines(tables: Tables) -> DataFrame:
    """Return the order id, product id and ``quantity`` of each raw or normalized line. Raw lines have quantity 1."""
    lines = tables["order_items"]
    return lines.select(
        *LINE_KEY,
        "quantity" if "quantity" in lines.columns else F.lit(1).alias("quantity"),
    )


def get_postal_directory(tables: Tables) -> DataFrame:
    """Return the postal code lookup table with its positional columns renamed to ``POSTAL_COLUMNS``."""
    return tables["zip_codes"].toDF(*POSTAL_COLUMNS)


def get_table_dimensions(table: str, dimensions: Tables) -> dict[str, DataFrame]:
    """Map each of the table's dimension columns to its dimension table."""
    return {
        column: dimensions[name] for column, name in DIMENSION_COLUMNS[table].items()
    }
