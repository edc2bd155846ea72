"""Consistency audits across inventory, order lines and orders that justify what normalization drops.

These run on the raw tables, before denormalized columns and duplicate lines are removed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.functions.numbers import total
from tableprep.functions.text import comparable, recode
from tableprep.functions.times import truncate_to_month
from tableprep.jobs import job
from tableprep.operators.audits import (
    check_dependency,
    check_time_order,
    condition_funnel,
    inconsistency_rate,
    filter_by_keys,
    reconcile_counts,
)
from tableprep.operators.duplicates import add_group_count, find_duplicates
from tableprep.operators.frames import union_with_label, union_all
from tableprep.operators.joins import join_lookup
from tableprep.operators.redundancy import (
    compare_with_parent,
    profile_redundant_columns,
    find_parent_mismatches,
    compute_redundancy_ratio,
)
from tableprep.plans.shop import (
    ALL_REDUNDANT_COLUMNS,
    LINE_KEY,
    REDUNDANT_LINE_ORDER_COLUMNS,
    REDUNDANT_LINE_PRICE_COLUMNS,
    MONEY_TYPE,
    ORDER_STAGES,
    REDUNDANT_INVENTORY_PRODUCT_COLUMNS,
    load_tables,
    with_parsed_timestamps,
)
from tableprep.sources.store import TableStore
from tableprep.sources.tables import Tables

# Order status implied by the last stage with a non-null timestamp.
STAGE_STATUSES = {
    "created_at": "Processing",
    "shipped_at": "Shipped",
    "delivered_at": "Complete",
    "returned_at": "Returned",
}


def get_ordered_inventory(tables: Tables) -> DataFrame:
    """Inner join each order line to its inventory item and order, adding the timestamps of both."""
    inventory = with_parsed_timestamps(tables["inventory_items"]).select(
        "id", "sold_at", "product_distribution_center_id"
    )
    orders = with_parsed_timestamps(tables["shop_orders"]).select(
        "id", "created_at", "shipped_at"
    )
    lines = tables["order_items"].select("inventory_item_id", "order_id")
    return join_lookup(
        join_lookup(lines, inventory, {"id": "inventory_item_id"}, "inner"),
        orders,
        {"id": "order_id"},
        "inner",
    )


def audit_sold_at(tables: Tables) -> DataFrame:
    """Count ordered inventory items that were never marked sold, and how many of them shipped anyway."""
    steps = {
        "unsold": F.col("sold_at").isNull(),
        "unsold_ordered": F.col("created_at").isNotNull(),
        "unsold_shipped": F.col("shipped_at").isNotNull(),
    }
    funnel = condition_funnel(get_ordered_inventory(tables), steps)
    return inconsistency_rate(
        funnel, "unsold_ordered", "unsold_shipped", "pct_of_wrong_data"
    )


def profile_redundancy(tables: Tables) -> DataFrame:
    """Profile each denormalized column against its parent. The inventory table may already have been dropped."""
    return union_all(
        profile_redundant_columns(tables, spec)
        for spec in ALL_REDUNDANT_COLUMNS
        if spec.key.child_table in tables
    )


def item_count_mismatches(tables: Tables) -> DataFrame:
    """Return orders whose ``num_of_item`` differs from their line count."""
    mismatches = reconcile_counts(
        tables["shop_orders"], tables["order_items"], "order_id", "num_of_item"
    )
    return mismatches.withColumnRenamed("child_count", "line_count")


@job
def audit_inventory_sold_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the inventory that was ordered but never marked sold actually shipped."""
    return audit_sold_at(load_tables(spark, data_dir))


@job
def sold_at_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare inventory ``sold_at`` with the order's creation and shipping timestamps, per distribution center."""
    sold_at = F.col("sold_at")
    created_at = F.col("created_at")
    shipped_at = F.col("shipped_at")
    alignment = (
        F.when(sold_at.isNull(), "unsold")
        .when(created_at.isNull(), "no_order_time")
        .when(sold_at == created_at, "at_order")
        .when(sold_at == shipped_at, "at_shipping")
        .when(sold_at < created_at, "before_order")
        .when(sold_at > shipped_at, "after_shipping")
        .otherwise("after_order")
    )
    line_counts = (
        get_ordered_inventory(load_tables(spark, data_dir))
        .groupBy(
            F.col("product_distribution_center_id").alias("distribution_center_id"),
            alignment.alias("alignment"),
        )
        .agg(F.count("*").alias("line_count"))
    )
    center_total = F.sum("line_count").over(
        Window.partitionBy("distribution_center_id")
    )
    return line_counts.withColumn("share", F.col("line_count") / center_total)


@job
def stock_link_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inventory items referenced by multiple order lines, or by a line for a different product."""
    tables = load_tables(spark, data_dir)
    inventory = tables["inventory_items"].selectExpr(
        "id", "product_id AS stocked_product_id"
    )
    matched_lines = join_lookup(
        tables["order_items"].select("inventory_item_id", "product_id"),
        inventory,
        {"id": "inventory_item_id"},
        "inner",
    )
    line_counts = matched_lines.groupBy("inventory_item_id", "stocked_product_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("product_id") != F.col("stocked_product_id")).alias(
            "other_product_lines"
        ),
    )
    return line_counts.filter("line_count > 1 OR other_product_lines > 0")


@job
def inventory_product_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each denormalized product column in inventory is functionally dependent on ``product_id``."""
    inventory = load_tables(spark, data_dir)["inventory_items"]
    report = check_dependency(
        inventory, "product_id", list(REDUNDANT_INVENTORY_PRODUCT_COLUMNS.columns)
    )
    return report.withColumnsRenamed(
        {"key_count": "product_count", "violating_keys": "violating_products"}
    )


@job
def time_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with out-of-order timestamps, such as lines created after they were shipped."""
    tables = load_tables(spark, data_dir)
    stages = {
        "order_items": ORDER_STAGES,
        "shop_orders": ORDER_STAGES,
        "inventory_items": ("created_at", "sold_at"),
    }
    return union_with_label(
        {
            name: check_time_order(with_parsed_timestamps(tables[name]), columns)
            for name, columns in stages.items()
        }
    )


@job
def order_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose status differs from the one their timestamps imply, before line-level status is dropped.

    ``finding`` is "unreadable_time" if the two would match had the reported stage's timestamp been parseable, and
    "conflict" otherwise. Statuses that don't map to a stage, such as cancellations, are skipped.
    """

    def infer_status(assumed_status: Column) -> Column:
        reached = [
            F.when(F.isnotnull(column) | (assumed_status == status), status)
            for column, status in STAGE_STATUSES.items()
        ]
        return F.coalesce(*reversed(reached), F.lit(STAGE_STATUSES["created_at"]))

    reported_status = recode(
        comparable("status"),
        {status.lower(): status for status in STAGE_STATUSES.values()},
    )
    statuses_with_raw_time = [
        F.when(F.isnotnull(column) & (reported_status == status), status)
        for column, status in STAGE_STATUSES.items()
    ]
    orders = with_parsed_timestamps(
        load_tables(spark, data_dir)["shop_orders"].withColumn(
            "written", F.coalesce(*statuses_with_raw_time)
        )
    )
    implied_status = infer_status(F.lit(None))
    finding = F.when(
        infer_status(F.col("written")) == reported_status, "unreadable_time"
    ).otherwise("conflict")
    return orders.filter(reported_status != implied_status).select(
        F.col("id").alias("order_id"),
        "status",
        implied_status.alias("implied_status"),
        finding.alias("finding"),
    )


@job
def compare_items_with_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every timestamp, status or user mismatch between an order line and its order.

    Also writes a side-by-side preview of 100 lines and their orders.
    """
    tables = load_tables(spark, data_dir)
    preview = compare_with_parent(tables, REDUNDANT_LINE_ORDER_COLUMNS, limit=100)
    TableStore(spark, output_dir).publish({"reports/lines_beside_orders": preview})
    return find_parent_mismatches(tables, REDUNDANT_LINE_ORDER_COLUMNS).selectExpr(
        "id AS item_id",
        "column_name",
        "order_id",
        "copy_value AS item_value",
        "parent_value AS order_value",
    )


@job
def sale_price_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a line's sale price equals the product's retail price."""
    return compute_redundancy_ratio(
        load_tables(spark, data_dir), REDUNDANT_LINE_PRICE_COLUMNS
    )


@job
def redundant_column_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each denormalized column matches its parent, and how many values dropping it would lose."""
    return profile_redundancy(load_tables(spark, data_dir))


@job
def reconcile_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose stored item count differs from their line count, before that column is dropped."""
    return item_count_mismatches(load_tables(spark, data_dir))


@job
def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lines that deduplication removes: all but the first for each order and product."""
    duplicates = find_duplicates(load_tables(spark, data_dir)["order_items"], LINE_KEY)
    return duplicates.selectExpr(
        *LINE_KEY, "int(occurrence) AS rn", "int(group_size) AS quantity"
    )


@job
def order_line_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``quantity``, the line count per order and product, to every order line before deduplication."""
    return add_group_count(
        load_tables(spark, data_dir)["order_items"].select("id", *LINE_KEY),
        LINE_KEY,
        "quantity",
    )


@job
def inspect_repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines of orders that contain a product more than once, before and after deduplication."""
    tables = load_tables(spark, data_dir)
    lines = tables["order_items"].select(*LINE_KEY)
    orders_with_duplicates = (
        lines.groupBy(*LINE_KEY)
        .count()
        .filter(F.col("count") > 1)
        .select("order_id")
        .distinct()
    )
    valid_order_ids = orders_with_duplicates.join(
        tables["shop_orders"].selectExpr("id AS order_id"), "order_id", "semi"
    )
    before = filter_by_keys(lines, valid_order_ids)
    after = before.groupBy(*LINE_KEY).agg(F.count("*").cast("int").alias("quantity"))
    return union_with_label(
        {
            "before": before.withColumn("quantity", F.lit(None).cast("int")),
            "after": after,
        },
        "stage",
    )


@job
def normalization_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly units and revenue before and after normalization drops each line's price and timestamp."""
    tables = load_tables(spark, data_dir)
    sales_month = truncate_to_month(F.col("created_at")).alias("sales_month")
    before = with_parsed_timestamps(tables["order_items"]).select(
        sales_month, F.col("sale_price").alias("price")
    )
    after = tables["order_items"].select(*LINE_KEY)
    after = join_lookup(
        after,
        with_parsed_timestamps(tables["shop_orders"]).select("id", sales_month),
        {"id": "order_id"},
    )
    after = join_lookup(
        after,
        tables["products"].selectExpr("id", "retail_price AS price"),
        {"id": "product_id"},
    )
    sides = {"before": before, "after": after.drop(*LINE_KEY)}
    monthly_totals = (
        union_with_label(sides, "side")
        .groupBy("sales_month")
        .agg(
            *(
                F.count_if(F.col("side") == side).alias(f"units_{side}")
                for side in sides
            ),
            *(
                total(F.when(F.col("side") == side, F.col("price")), MONEY_TYPE).alias(
                    f"revenue_{side}"
                )
                for side in sides
            ),
        )
    )
    return monthly_totals.withColumn(
        "revenue_change",
        (F.col("revenue_after") - F.col("revenue_before")).cast(MONEY_TYPE),
    )
