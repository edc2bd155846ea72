"""Sales reports across US states, using the normalized model's definitions.

Each unit is valued at its product's retail price and inherits its timestamp, status and user from its order. The
reports accept either the raw tables or the published warehouse.
"""

from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.functions.numbers import total
from tableprep.functions.times import (
    elapsed_seconds,
    truncate_to_month,
    calendar_months_between,
)
from tableprep.jobs import job
from tableprep.operators.baskets import recurring_pairs
from tableprep.operators.cleaning import fill_constant, impute_by_ratio
from tableprep.operators.joins import join_lookup
from tableprep.operators.quantiles import exact_percentiles
from tableprep.operators.time_joins import asof_join
from tableprep.plans.cleaning import UNNAMED
from tableprep.plans.shop import (
    HOME_COUNTRY,
    MARGIN_TYPE,
    MONEY_TYPE,
    load_tables,
    get_order_lines,
    with_dimension_names,
    with_parsed_timestamps,
)
from tableprep.sources.scratch import materialize
from tableprep.sources.store import TableStore
from tableprep.sources.tables import Tables

# Lookback window for attributing an order to a visit.
ATTRIBUTION_WINDOW = timedelta(days=30)


def get_domestic_users(tables: Tables) -> DataFrame:
    """Return the ``user_id`` and ``state`` of users in the home country."""
    return (
        tables["shop_users"]
        .filter(F.col("country") == HOME_COUNTRY)
        .selectExpr("id AS user_id", "state")
    )


def get_parsed_orders(tables: Tables) -> DataFrame:
    """Return orders with parsed timestamps and ``id`` renamed to ``order_id``."""
    return with_parsed_timestamps(tables["shop_orders"]).withColumnRenamed(
        "id", "order_id"
    )


def get_domestic_orders(tables: Tables) -> DataFrame:
    """Return orders placed by users in the home country, with the user's ``state``."""
    return join_lookup(
        get_parsed_orders(tables), get_domestic_users(tables), ["user_id"], "inner"
    )


def exclude_cancelled(orders: DataFrame) -> DataFrame:
    """Filter out cancelled orders; all other orders count as sales."""
    return orders.filter(~F.col("status").eqNullSafe("Cancelled"))


def compute_order_totals(
    tables: Tables, products: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Compute ``units``, ``revenue`` and ``margin`` per ``order_id``.

    With ``products="left"``, lines with no matching product also count toward ``units``. Pre-aggregating lines
    makes the join to orders one-to-one, so orders can be counted without a distinct count.
    """
    imputed_products = impute_by_ratio(tables["products"], "cost", "retail_price")
    prices = imputed_products.selectExpr(
        "id", "retail_price", "retail_price - cost AS margin"
    )
    lines = join_lookup(get_order_lines(tables), prices, {"id": "product_id"}, products)
    return lines.groupBy("order_id").agg(
        total("quantity").alias("units"),
        total(F.col("quantity") * F.col("retail_price"), MONEY_TYPE).alias("revenue"),
        total(F.col("quantity") * F.col("margin"), MARGIN_TYPE).alias("margin"),
    )


def aggregate_monthly_state_sales(tables: Tables, *measures: Column) -> DataFrame:
    """Aggregate ``compute_order_totals`` by non-null ``state`` and ``sales_month``, omitting months without sales."""
    sales = exclude_cancelled(get_domestic_orders(tables)).join(
        compute_order_totals(tables), "order_id"
    )
    monthly = sales.groupBy(
        "state", truncate_to_month(F.col("created_at")).alias("sales_month")
    ).agg(*measures)
    return materialize(monthly).dropna(subset=["state", "sales_month"])


def _join_order_lines(tables: Tables, orders: DataFrame) -> DataFrame:
    return join_lookup(get_order_lines(tables), orders, ["order_id"], "inner")


def _join_products(tables: Tables, df: DataFrame, *columns: str) -> DataFrame:
    return join_lookup(
        df,
        with_dimension_names(tables, "products", *columns).select("id", *columns),
        {"id": "product_id"},
        "inner",
    )


@job
def regional_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish order count, units, revenue and margin by US state and order status."""
    tables = load_tables(spark, data_dir)
    summary = (
        get_domestic_orders(tables)
        .join(compute_order_totals(tables), "order_id")
        .groupBy("state", "status")
        .agg(
            F.count("*").alias("order_count"),
            total("units").alias("units"),
            total("revenue", MONEY_TYPE).alias("revenue"),
            total("margin", MARGIN_TYPE).alias("margin"),
        )
    )
    return TableStore(spark, output_dir).publish({"regional_sales": summary})[
        "regional_sales"
    ]


@job
def state_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled monthly revenue per US state, with its running total and year-over-year growth."""
    monthly = aggregate_monthly_state_sales(
        load_tables(spark, data_dir), total("revenue", MONEY_TYPE).alias("revenue")
    )
    month_range = monthly.agg(
        F.struct(
            F.min("sales_month").alias("first"), F.max("sales_month").alias("last")
        )
    ).scalar()
    calendar = (
        monthly.select("state")
        .distinct()
        .withColumn("span", month_range)
        .withColumn(
            "month_no",
            F.explode(
                F.sequence(F.lit(0), calendar_months_between("span.first", "span.last"))
            ),
        )
        .select(
            "state", F.add_months("span.first", F.col("month_no")).alias("sales_month")
        )
    )
    gap_filled = calendar.join(monthly, ["state", "sales_month"], "left").fillna(
        {"revenue": 0}
    )
    # Each state now has one row per month, so window partitions stay small regardless of sales volume.
    state_window = Window.partitionBy("state").orderBy("sales_month")
    return gap_filled.select(
        "state",
        "sales_month",
        "revenue",
        F.sum("revenue").over(state_window).cast(MONEY_TYPE).alias("running_revenue"),
        F.lag("revenue", 12).over(state_window).alias("revenue_year_before"),
    ).withColumn(
        "growth", F.expr("try_divide(double(revenue), double(revenue_year_before)) - 1")
    )


@job
def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate US sales by state, department and category, with all subtotals and exact distinct buyer counts.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for state, 2 for department and 1 for category.
    """
    tables = load_tables(spark, data_dir)
    lines = _join_order_lines(tables, exclude_cancelled(get_domestic_orders(tables)))
    sales = _join_products(tables, lines, "department", "category", "retail_price")
    # Each user has one state, so buyer counts are additive across states; only product levels need per-buyer rows.
    buyer_keys = ["user_id", "state"]
    grouping_sets = [
        [*buyer_keys, "department", "category"],
        [*buyer_keys, "department"],
        [*buyer_keys, "category"],
        buyer_keys,
    ]
    per_buyer = sales.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.grouping_id().alias("level"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("retail_price")).alias("revenue"),
    )
    group_keys = ["level", "department", "category"]
    totals = per_buyer.groupingSets(
        [["state", *group_keys], group_keys], "state", *group_keys
    ).agg(
        F.grouping("state").alias("all_states"),
        F.sum("units").alias("units"),
        total("revenue", MONEY_TYPE).alias("revenue"),
        F.count("*").alias("buyers"),
    )
    return totals.selectExpr(
        "int(4 * all_states + level) AS rolled_up",
        "state",
        "department",
        "category",
        "units",
        "revenue",
        "buyers",
    )


@job
def top_products_by_state(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the ``top`` products by revenue in each US state, with their share of state revenue."""
    tables = load_tables(spark, data_dir)
    lines = _join_order_lines(
        tables,
        exclude_cancelled(get_domestic_orders(tables)).filter(
            F.col("state").isNotNull()
        ),
    )
    sales = lines.groupBy("state", "product_id").agg(F.sum("quantity").alias("units"))
    sales = _join_products(tables, sales, "retail_price")
    revenue = (F.col("units") * F.coalesce("retail_price", F.lit(0))).cast(MONEY_TYPE)
    sales = materialize(
        sales.select("state", "product_id", "units", revenue.alias("revenue"))
    )
    # Spark also applies the rank filter before the shuffle, so each task shuffles only its top rows per state.
    rank = F.row_number().over(
        Window.partitionBy("state").orderBy(F.desc("revenue"), "product_id")
    )
    top_products = sales.withColumn("sales_rank", rank).filter(
        F.col("sales_rank") <= top
    )
    top_products = top_products.join(
        sales.groupBy("state").agg(F.sum("revenue").alias("state_revenue")), "state"
    )
    return fill_constant(
        _join_products(tables, top_products, "name"), {"name": UNNAMED}
    ).selectExpr(
        "state",
        "sales_rank",
        "product_id",
        "name",
        "units",
        "revenue",
        "try_divide(double(revenue), double(state_revenue)) AS revenue_share",
    )


@job
def fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and p90 delivery times and the return rate per distribution center and state."""
    tables = load_tables(spark, data_dir)
    created_at = F.col("created_at")
    delivered_at = F.col("delivered_at")
    deliveries = (
        get_domestic_orders(tables)
        .filter(delivered_at >= created_at)
        .select(
            "order_id",
            "state",
            elapsed_seconds(created_at, delivered_at).alias("seconds"),
            F.col("returned_at").isNotNull().cast("int").alias("returned"),
        )
    )
    route_keys = ["distribution_center_id", "state"]
    lines = _join_products(
        tables, _join_order_lines(tables, deliveries), "distribution_center_id"
    )
    count_exprs = F.sum("quantity").alias("lines"), F.sum(
        F.col("quantity") * F.col("returned")
    ).alias("returns")
    histogram = materialize(lines.groupBy(*route_keys, "seconds").agg(*count_exprs))
    return_rates = histogram.groupBy(*route_keys).agg(
        F.sum("lines").alias("line_count"),
        (F.sum("returns") / F.sum("lines")).alias("return_rate"),
    )
    percentiles = exact_percentiles(
        histogram,
        route_keys,
        "seconds",
        "lines",
        {"median_seconds": 50, "p90_seconds": 90},
    )
    return join_lookup(
        return_rates, percentiles, route_keys, "inner", match_nulls=True
    ).select(*route_keys, "line_count", "median_seconds", "p90_seconds", "return_rate")


@job
def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly purchase retention for user cohorts defined by signup month and traffic source."""
    tables = load_tables(spark, data_dir)
    month = truncate_to_month(F.col("created_at"))
    cohort_keys = ["cohort_month", "traffic_source"]
    users = with_parsed_timestamps(
        with_dimension_names(tables, "shop_users", "traffic_source")
    )
    users = users.select("id", month.alias("cohort_month"), "traffic_source")
    monthly_user_orders = (
        get_parsed_orders(tables).groupBy("user_id", month.alias("order_month")).count()
    )
    cohort_activity = (
        join_lookup(monthly_user_orders, users, {"id": "user_id"}, "inner")
        .groupBy(
            *cohort_keys,
            calendar_months_between("cohort_month", "order_month").alias("months_since")
        )
        .agg(F.count("*").alias("buyers"), F.sum("count").alias("order_count"))
        .filter(F.col("months_since") >= 0)
    )
    cohort_sizes = users.groupBy(*cohort_keys).agg(F.count("*").alias("cohort_users"))
    return join_lookup(
        cohort_activity, cohort_sizes, cohort_keys, "inner", match_nulls=True
    ).selectExpr(
        *cohort_keys,
        "months_since",
        "cohort_users",
        "buyers",
        "order_count",
        "buyers / cohort_users AS retention"
    )


@job
def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two orders and compute their lift."""
    pairs = recurring_pairs(
        load_tables(spark, data_dir)["order_items"], "order_id", "product_id"
    )
    return pairs.toDF(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b", "lift"
    )


@job
def revenue_by_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the traffic source of the user's last event in the preceding 30 days."""
    tables = load_tables(spark, data_dir)
    events_with_source = with_dimension_names(
        tables, "web_events", "traffic_source"
    ).filter(F.col("traffic_source").isNotNull())
    touchpoints = with_parsed_timestamps(events_with_source).select(
        "user_id", "created_at", "id", "traffic_source"
    )
    orders = get_parsed_orders(tables).select("order_id", "user_id", "created_at")
    attributed_orders = asof_join(
        orders, touchpoints, "user_id", "created_at", ATTRIBUTION_WINDOW, tie="id"
    )
    return (
        attributed_orders.select("order_id", "match.traffic_source")
        .join(compute_order_totals(tables, products="left"), "order_id", "left")
        .groupBy("traffic_source")
        .agg(
            F.count("*").alias("order_count"),
            total("units").alias("units"),
            total("revenue", MONEY_TYPE).alias("revenue"),
        )
    )
