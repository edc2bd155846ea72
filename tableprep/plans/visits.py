"""Clickstream analytics jobs: conversion paths, time to purchase and event log quality checks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.times import elapsed_micros, truncate_to_month
from tableprep.jobs import job
from tableprep.operators import sessions
from tableprep.operators.graphs import compute_hitting_probability
from tableprep.operators.ordering import with_neighbour_values
from tableprep.operators.profiling import SKETCH_BITS
from tableprep.operators.time_joins import nearest_join
from tableprep.plans.shop import (
    PURCHASE_SESSIONS_TABLE,
    load_tables,
    with_dimension_names,
    with_parsed_timestamps,
)
from tableprep.sources.scratch import materialize
from tableprep.sources.store import TableStore

# Maximum time difference between a purchase event and its matching order.
ORDER_MATCH_WINDOW = timedelta(seconds=600)

_PERCENTS = (50, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


def _load_events(
    spark: SparkSession, data_dir: str, *dimension_columns: str
) -> DataFrame:
    """Load the raw or published event log, with the event type and ``dimension_columns`` as strings."""
    return with_dimension_names(
        load_tables(spark, data_dir), "web_events", "event_type", *dimension_columns
    )


@job
def purchase_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per converted session, spanning its first interaction to its final purchase."""
    converted_sessions = sessions.purchase_sessions(_load_events(spark, data_dir))
    return TableStore(spark, output_dir).publish(
        {PURCHASE_SESSIONS_TABLE: converted_sessions}
    )[PURCHASE_SESSIONS_TABLE]


@job
def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average time from first interaction to purchase, overall and by traffic source and browser."""
    segment_columns = ("traffic_source", "browser")
    converted_sessions = sessions.purchase_sessions(
        _load_events(spark, data_dir, *segment_columns), start_columns=segment_columns
    )
    return sessions.time_to_purchase(converted_sessions, segment_columns)


@job
def approx_time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 time to purchase per traffic source. Percentiles are robust to outlier sessions."""
    converted_sessions = sessions.purchase_sessions(
        _load_events(spark, data_dir, "traffic_source"),
        start_columns=["traffic_source"],
    )
    percentiles = F.percentile_approx(
        "time_taken", [percent / 100 for percent in _PERCENTS], _PERCENTILE_ACCURACY
    )
    source_stats = converted_sessions.groupBy("traffic_source").agg(
        F.map_from_arrays(F.lit(list(_PERCENTS)), percentiles).alias("seconds"),
        F.count("time_taken").alias("session_count"),
    )
    by_percentile = source_stats.select(
        "*", F.explode("seconds").alias("pct", "approx_seconds")
    )
    return by_percentile.select(
        "traffic_source", "pct", "session_count", "approx_seconds"
    )


@job
def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each funnel stage in order (product, cart, purchase), per traffic source."""
    events = _load_events(spark, data_dir, "traffic_source")
    depths = sessions.funnel_depth(
        events, ("product", "cart", "purchase"), ["traffic_source"]
    )
    stages = ("session_count", "viewed", "carted", "purchased")
    stage_counts = depths.groupBy("traffic_source").agg(
        *(
            F.count_if(F.col("depth") >= depth).alias(stage)
            for depth, stage in enumerate(stages)
        )
    )
    return stage_counts.withColumn(
        "conversion", F.col("purchased") / F.col("session_count")
    )


@job
def paths_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by their event path from first interaction to final purchase."""
    paths = sessions.paths_to_goal(_load_events(spark, data_dir))
    path_counts = materialize(
        paths.groupBy("event_path").agg(
            F.count("*").alias("session_count"),
            F.avg("event_count").alias("avg_events"),
        )
    )
    share = F.col("session_count") / path_counts.agg(F.sum("session_count")).scalar()
    return path_counts.select(
        "event_path", "session_count", share.alias("share"), "avg_events"
    )


@job
def purchase_chance_by_page(
    spark: SparkSession, data_dir: str, steps: int = 8
) -> DataFrame:
    """Compute each page's purchase probability within ``steps`` steps, using a Markov chain of observed transitions."""
    events = sessions.filter_session_events(_load_events(spark, data_dir)).select(
        "session_id",
        *sessions.EVENT_ORDER,
        F.substring_index("uri", "?", 1).alias("page"),
        F.col("event_type").eqNullSafe("purchase").alias("is_goal"),
    )
    events_with_next = with_neighbour_values(
        events,
        ["session_id"],
        sessions.EVENT_ORDER,
        following={"next": F.struct("page", "is_goal")},
    )
    outcome = (
        F.when(F.col("next").isNull(), "end")
        .when(F.col("next.is_goal"), "goal")
        .otherwise("move")
    )
    transitions = events_with_next.filter(~F.col("is_goal")).groupBy(
        F.col("page").alias("state"),
        outcome.alias("outcome"),
        F.col("next.page").alias("next_state"),
    )
    return compute_hitting_probability(transitions.count(), steps).withColumnRenamed(
        "state", "page"
    )


@job
def session_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with inconsistent sequence numbers, timestamps or users, which would distort time to purchase."""
    error_counts = sessions.count_sequence_errors(
        load_tables(spark, data_dir)["web_events"]
    )
    error_columns = (
        "null_numbers",
        "missing_numbers",
        "repeated_numbers",
        "backward_steps",
        "extra_users",
    )
    return error_counts.filter(F.greatest(*error_columns) > 0)


@job
def match_purchases_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the event log with orders by matching each purchase event to the user's nearest order in time."""
    tables = load_tables(spark, data_dir)
    columns = ("id", "user_id", "created_at")
    events = with_parsed_timestamps(
        with_dimension_names(tables, "web_events", "event_type")
    )
    purchases = events.filter(F.col("event_type") == "purchase").select(*columns)
    orders = with_parsed_timestamps(tables["shop_orders"]).select(*columns)
    return nearest_join(
        purchases, orders, "user_id", "created_at", ORDER_MATCH_WINDOW, tie="id"
    ).select(
        F.col("id").alias("event_id"),
        "user_id",
        F.col("match.id").alias("order_id"),
        elapsed_micros(F.col("created_at"), F.col("match.created_at")).alias(
            "gap_micros"
        ),
    )


@job
def approx_sessions_by_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct sessions per state by month, year and all time, from persisted monthly HyperLogLog sketches.

    Distinct counts are not additive, but sketches are mergeable, so rollups don't need to rescan the event log.
    """
    events = with_parsed_timestamps(load_tables(spark, data_dir)["web_events"]).filter(
        F.col("session_id").isNotNull()
    )
    sketches = events.groupBy(
        "state", truncate_to_month(F.col("created_at")).alias("month")
    ).agg(
        F.count("*").alias("event_rows"),
        F.hll_sketch_agg(F.xxhash64("session_id"), SKETCH_BITS).alias("sessions"),
    )
    stored_sketches = TableStore(spark, output_dir).publish(
        {"monthly_session_sketches": sketches}
    )["monthly_session_sketches"]
    date_str = F.col("month").cast("string")
    time_spans = F.explode(
        F.array(date_str.substr(1, 7), date_str.substr(1, 4), F.lit("all"))
    )
    return (
        stored_sketches.filter(F.col("month").isNotNull())
        .withColumn("time_span", time_spans)
        .groupBy("state", "time_span")
        .agg(
            F.sum("event_rows").alias("event_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("approx_sessions"),
        )
    )
