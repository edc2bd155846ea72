"""Machine learning jobs: imputation, propensity, segmentation, recommendation, forecasting and anomaly detection.

Predictive jobs train on one split and also score the holdout, so their output can be used for evaluation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.numbers import total
from tableprep.functions.text import comparable, words
from tableprep.functions.times import elapsed_seconds, parse_time
from tableprep.jobs import job
from tableprep.models.attributes import predict_by_feature_votes, predict_by_ratio
from tableprep.models.forecast import forecast_by_region
from tableprep.models.outliers import add_outlier_score
from tableprep.models.propensity import predict_probability, categorical_feature
from tableprep.models.recommender import recommend
from tableprep.models.segments import assign_segments
from tableprep.operators.joins import join_lookup
from tableprep.operators.sessions import first_event, filter_session_events
from tableprep.plans.sales import (
    aggregate_monthly_state_sales,
    compute_order_totals,
    get_parsed_orders,
    exclude_cancelled,
)
from tableprep.plans.shop import (
    MONEY_TYPE,
    load_tables,
    get_order_lines,
    with_dimension_names,
    with_parsed_timestamps,
)
from tableprep.sources.scratch import materialize

# Sessions and orders on or after this date form the test set for the propensity models.
TEST_PERIOD_START = date(2024, 1, 1)

# Default as-of date for recommendations and forecasts.
FORECAST_START = date(2024, 7, 1)

# A session is anomalous if any of its metrics is at least this many standard deviations above the baseline.
ANOMALY_SCORE_THRESHOLD = 4.0

# Number of inter-event gaps at which the event rate score gets half weight, so short bursts aren't flagged as crawlers.
_GAPS_FOR_HALF_WEIGHT = 3

_CATEGORY_BUCKETS = 4_096


def _split_by_id(label_column: str) -> Column:
    """Assign labeled rows to test if their id is divisible by 5, else to train. Mark unlabeled rows as missing."""
    return (
        F.when(F.col(label_column).isNull(), "missing")
        .when(F.col("id") % 5 == 0, "test")
        .otherwise("train")
    )


def _split_by_time(time_column: str, test_from: date) -> Column:
    return F.when(F.col(time_column).cast("date") < test_from, "train").otherwise(
        "test"
    )


def _is_train() -> Column:
    return F.col("data_split") == "train"


@job
def learn_product_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cost from price, category and brand, to impute missing costs more accurately than a global ratio."""
    priced_products = load_tables(spark, data_dir)["products"].filter(
        F.col("retail_price").isNotNull()
    )
    priced_products = priced_products.withColumn("data_split", _split_by_id("cost"))
    factors = [F.col("category"), comparable("brand")]
    predictions = predict_by_ratio(
        priced_products, _is_train(), "cost", "retail_price", factors, "predicted_cost"
    )
    return predictions.select("id", "cost", "data_split", "predicted_cost")


@job
def learn_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict category from product name tokens, to impute null categories, which a dimension cannot store."""
    products = load_tables(spark, data_dir)["products"].withColumn(
        "data_split", _split_by_id("category")
    )
    predictions = predict_by_feature_votes(
        products, _is_train(), "category", words("name"), "predicted_category"
    )
    return predictions.select("id", "category", "data_split", "predicted_category")


@job
def learn_session_conversion(
    spark: SparkSession, data_dir: str, test_from: date = TEST_PERIOD_START
) -> DataFrame:
    """Predict each session's purchase probability from its first event."""
    dimension_columns = ("traffic_source", "browser", "event_type")
    events = with_dimension_names(
        load_tables(spark, data_dir), "web_events", *dimension_columns
    )
    sessions = (
        filter_session_events(events)
        .groupBy("session_id")
        .agg(
            first_event("created_at", "user_id", *dimension_columns).alias("first"),
            F.bool_or(F.col("event_type").eqNullSafe("purchase")).alias("purchased"),
        )
    )
    sessions = sessions.select("session_id", "purchased", "first.*").withColumn(
        "created_at", parse_time("created_at")
    )
    sessions = materialize(sessions).dropna(subset="created_at")
    sessions = sessions.withColumn(
        "data_split", _split_by_time("created_at", test_from)
    )
    features = F.array(
        *(
            categorical_feature(column, comparable(column))
            for column in dimension_columns
        ),
        categorical_feature("signed_in", F.col("user_id").isNotNull()),
        categorical_feature("hour", F.hour("created_at")),
    )
    predictions = predict_probability(sessions, _is_train(), "purchased", features)
    return predictions.select("session_id", "data_split", "purchased", "score")


@job
def learn_order_returns(
    spark: SparkSession, data_dir: str, test_from: date = TEST_PERIOD_START
) -> DataFrame:
    """Predict at delivery whether an order will be returned, from its items, delivery time and user attributes."""
    tables = load_tables(spark, data_dir)
    products = with_dimension_names(tables, "products", "category").select(
        "id", "category"
    )
    lines = join_lookup(get_order_lines(tables), products, {"id": "product_id"})
    # Hash categories into buckets before collect_set to bound the set size, even for very large orders.
    category = categorical_feature(
        "category", F.pmod(F.hash("category"), _CATEGORY_BUCKETS)
    )
    basket_features = lines.groupBy("order_id").agg(
        F.sum("quantity").alias("units"), F.collect_set(category).alias("categories")
    )
    orders = (
        get_parsed_orders(tables)
        .dropna(subset=["created_at", "delivered_at"])
        .join(basket_features, "order_id", "left")
    )
    orders = join_lookup(
        orders, tables["shop_users"].select("id", "age", "country"), {"id": "user_id"}
    )

    delivery_days = F.floor(
        elapsed_seconds(F.col("created_at"), F.col("delivered_at")) / 86_400
    )
    user_features = F.array(
        categorical_feature("age", F.floor(F.col("age") / 10)),
        categorical_feature("country", comparable("country")),
    )
    examples = orders.select(
        "order_id",
        _split_by_time("created_at", test_from).alias("data_split"),
        F.col("returned_at").isNotNull().alias("returned"),
        F.concat(
            user_features, F.coalesce(F.sort_array("categories"), F.array())
        ).alias("traits"),
        (F.signum(delivery_days) * F.log1p(F.abs(delivery_days))).alias("days"),
        F.log1p(F.coalesce("units", F.lit(0))).alias("size"),
    )
    predictions = predict_probability(
        materialize(examples),
        _is_train(),
        "returned",
        F.col("traits"),
        ["days", "size"],
    )
    return predictions.select("order_id", "data_split", "returned", "score")


@job
def cluster_customers(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    tables = load_tables(spark, data_dir)
    orders = exclude_cancelled(get_parsed_orders(tables)).dropna(subset="created_at")
    customers = (
        orders.join(compute_order_totals(tables), "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.max("created_at").cast("date").alias("last_day"),
            F.count("*").alias("order_count"),
            total("revenue", MONEY_TYPE).alias("revenue"),
        )
    )
    customers = materialize(
        customers.join(
            tables["shop_users"].selectExpr("id AS user_id"), "user_id", "semi"
        )
    )
    recency = F.datediff(customers.agg(F.max("last_day")).scalar(), "last_day")
    rfm_features = customers.select(
        "user_id", recency.alias("recency_days"), "order_count", "revenue"
    )
    return assign_segments(
        rfm_features, ["recency_days", "order_count", "revenue"], segments
    )


@job
def recommend_products(
    spark: SparkSession, data_dir: str, as_of: date = FORECAST_START, count: int = 10
) -> DataFrame:
    """Recommend ``count`` not-yet-purchased products to each customer, based on purchases before ``as_of``."""
    tables = load_tables(spark, data_dir)
    orders = (
        get_parsed_orders(tables)
        .filter(F.col("created_at").cast("date") < as_of)
        .select("order_id", "user_id")
    )
    orders = join_lookup(
        orders, tables["shop_users"].select("id"), {"id": "user_id"}, "semi"
    )
    purchases = join_lookup(
        get_order_lines(tables), orders, ["order_id"], "inner"
    ).select("user_id", "product_id")
    products = with_dimension_names(tables, "products", "category").selectExpr(
        "id AS product_id", "category"
    )
    return recommend(purchases, products, count)


@job
def forecast_state_sales(
    spark: SparkSession, data_dir: str, as_of: date = FORECAST_START, months: int = 6
) -> DataFrame:
    """Return forecast and actual units sold per US state for ``months`` months, starting in the month of ``as_of``."""
    monthly_sales = aggregate_monthly_state_sales(
        load_tables(spark, data_dir), F.sum("units").alias("units")
    )
    forecast = forecast_by_region(
        monthly_sales, "state", "sales_month", "units", as_of.replace(day=1), months
    )
    return forecast.join(monthly_sales, ["state", "sales_month"], "left").selectExpr(
        "state",
        "sales_month",
        "coalesce(units, 0) AS actual_units",
        "forecast AS forecast_units",
    )


@job
def detect_unusual_sessions(
    spark: SparkSession, data_dir: str, threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Score each session for crawler or shared-account behavior, so anomalies can be excluded from reports.

    Event count and event rate indicate crawlers; sessions per account indicate shared accounts. ``score`` is the
    highest of the three outlier scores, in standard deviations. At or above ``threshold``, ``is_unusual`` is true
    and ``reason`` identifies the highest-scoring metric.
    """
    sessions = materialize(
        _compute_session_features(load_tables(spark, data_dir)["web_events"])
    )
    sessions = add_outlier_score(sessions, "event_count", "many_events")
    sessions = add_outlier_score(sessions, "events_per_minute", "fast_pace")
    squared_gap_count = F.pow(F.col("event_count") - 1, 2)
    weight = squared_gap_count / (squared_gap_count + _GAPS_FOR_HALF_WEIGHT**2)
    sessions = sessions.withColumn("fast_pace", weight * F.col("fast_pace"))
    reasons = ("many_events", "fast_pace", "shared_account")
    top_signal = F.greatest(
        *(
            F.struct(F.col(reason).alias("score"), F.lit(reason).alias("reason"))
            for reason in reasons
        )
    )
    is_unusual = top_signal["score"] >= threshold
    anomaly_columns = {
        "score": top_signal["score"],
        "is_unusual": is_unusual,
        "reason": F.when(is_unusual, top_signal["reason"]),
    }
    return sessions.withColumns(anomaly_columns).drop(*reasons)


def _compute_session_features(events: DataFrame) -> DataFrame:
    """Compute each session's event count, event rate and highest session-count outlier score among its accounts."""
    events = (
        with_parsed_timestamps(events)
        .filter("session_id IS NOT NULL")
        .select("session_id", "id", "user_id", "created_at")
    )
    user_sessions = materialize(
        events.distinct()
        .groupBy("session_id", "user_id")
        .agg(
            F.count("*").alias("events"),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
        )
    )
    # Score at the account level: at the session level, a large shared account would dominate the baseline.
    accounts = (
        user_sessions.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("account_sessions"))
    )
    accounts = add_outlier_score(accounts, "account_sessions", "shared_account")
    sessions = (
        join_lookup(user_sessions, accounts, ["user_id"])
        .groupBy("session_id")
        .agg(
            F.sum("events").alias("event_count"),
            elapsed_seconds(F.min("first"), F.max("last")).alias("seconds"),
            F.count("user_id").alias("user_count"),
            F.coalesce(F.max("account_sessions"), F.lit(0)).alias("account_sessions"),
            F.coalesce(F.max("shared_account"), F.lit(0.0)).alias("shared_account"),
        )
    )
    gap_count = F.nullifzero(F.col("event_count") - 1)
    return sessions.withColumn(
        "events_per_minute", 60 * gap_count / (F.col("seconds") + 1)
    )
