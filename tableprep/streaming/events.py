"""Streaming jobs that clean, normalize and monitor the event log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.numbers import total
from tableprep.functions.text import is_sentinel
from tableprep.functions.times import parse_time
from tableprep.jobs import job
from tableprep.operators.frames import union_with_label
from tableprep.operators.joins import join_lookup
from tableprep.operators.merging import flag_new_keys
from tableprep.operators.sessions import purchase_sessions
from tableprep.plans.cleaning import repair_events
from tableprep.plans.dimensions import extend_dimensions_and_encode
from tableprep.plans.shop import (
    DIMENSION_COLUMNS,
    PURCHASE_SESSIONS_TABLE,
    load_raw_tables,
)
from tableprep.session import run_concurrently
from tableprep.sources.scratch import materialized
from tableprep.sources.store import Draft, TableStore
from tableprep.sources.tables import select_tables
from tableprep.streaming.runner import Pace, run_stream


@job
def stream_clean_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append deduplicated incoming events to the cleaned log, with cities repaired and timestamps parsed.

    Duplicates are detected against the ids already in the log. A streaming ``dropDuplicates`` would keep a second
    copy of every id in the state store, and shuffle all copies of an event to one task without partial aggregation.
    """
    tables = load_raw_tables(spark, data_dir)

    def append_new_events(draft: Draft, batch: DataFrame) -> None:
        cleaned = repair_events(
            {"web_events": batch, "zip_codes": tables["zip_codes"]}
        ).distinct()
        if "web_events" not in draft:
            draft.append("web_events", cleaned)
            return
        with materialized(cleaned) as events:
            flagged = flag_new_keys(events, draft["web_events"], "id", "is_new")
            draft.append("web_events", flagged.filter("is_new").drop("is_new"))

    event_stream = tables.stream("web_events", pace.source_options)
    return run_stream(
        TableStore(spark, output_dir),
        "clean_events",
        event_stream,
        append_new_events,
        pace,
    )["web_events"]


@job
def stream_encode_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Store incoming events with dimension ids, adding unseen values to the dimensions without changing existing ids.

    New dimension members are committed in the same release as the events that use them. Returns each member with
    the number of stored events that reference it.
    """
    event_stream = load_raw_tables(spark, data_dir).stream(
        "web_events", pace.source_options
    )

    def append_encoded_events(draft: Draft, batch: DataFrame) -> None:
        # A micro-batch doesn't support column pruning. Materialize it so each dimension reads only its own column.
        with materialized(batch) as events:
            draft.append(
                "web_events", extend_dimensions_and_encode(draft, "web_events", events)
            )

    release = run_stream(
        TableStore(spark, output_dir),
        "encode_events",
        event_stream,
        append_encoded_events,
        pace,
    )
    dimensions = DIMENSION_COLUMNS["web_events"]
    ids = release["web_events"].select(
        *(F.col(f"{column}_id").alias(name) for column, name in dimensions.items())
    )
    event_counts = (
        ids.unpivot([], None, "dimension", "id")
        .groupBy("dimension", "id")
        .agg(F.count("*").alias("event_rows"))
    )
    return (
        union_with_label(select_tables(release, dimensions.values()), "dimension")
        .join(event_counts, ["dimension", "id"], "left")
        .fillna(0)
    )


@job
def stream_purchase_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update the purchase sessions table, handling late, duplicate and out-of-order events.

    Each session's state holds only its first event and last purchase, regardless of session length.
    """
    session_updates = purchase_sessions(
        load_raw_tables(spark, data_dir).stream("web_events", pace.source_options)
    )

    def upsert_sessions(draft: Draft, sessions: DataFrame) -> None:
        draft.upsert(PURCHASE_SESSIONS_TABLE, sessions, ["session_id"])

    release = run_stream(
        TableStore(spark, output_dir),
        "purchase_sessions",
        session_updates,
        upsert_sessions,
        pace,
        "update",
    )
    return release[PURCHASE_SESSIONS_TABLE]


@job
def stream_event_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain daily data quality counts of duplicates, placeholder cities, anonymous events and unknown users."""
    tables = load_raw_tables(spark, data_dir)
    event_stream = tables.stream("web_events", pace.source_options).select(
        "id",
        "user_id",
        parse_time("created_at").cast("date").alias("event_date"),
        is_sentinel("city").alias("has_placeholder"),
    )
    metrics_table = "daily_event_quality"
    seen_ids_table = "state/event_ids"

    def update_metrics(draft: Draft, batch: DataFrame) -> None:
        with materialized(batch.groupBy(*batch.columns).count()) as events:
            flagged = flag_new_keys(events, draft.get(seen_ids_table), "id", "is_new")
            counts = _quality_counts(flagged, tables["shop_users"])
            counts = (
                counts.unionByName(draft[metrics_table])
                if metrics_table in draft
                else counts
            )
            totals = counts.groupBy("event_date").agg(
                *(total(name).alias(name) for name in counts.columns[1:])
            )
            writes = {
                "counts": partial(draft.write, {metrics_table: totals}),
                "ids": partial(
                    draft.append, seen_ids_table, flagged.filter("is_new").select("id")
                ),
            }
            run_concurrently(spark, writes)

    return run_stream(
        TableStore(spark, output_dir),
        "event_quality",
        event_stream,
        update_metrics,
        pace,
    )[metrics_table]


def _quality_counts(events: DataFrame, users: DataFrame) -> DataFrame:
    """Compute a batch's increments to the daily counts, pre-aggregating by date and user to avoid join skew."""
    user_counts = events.groupBy("event_date", "user_id").agg(
        F.sum("count").alias("delivered_rows"),
        F.count_if("is_new").alias("event_count"),
        F.count_if(F.col("is_new") & F.col("has_placeholder")).alias(
            "placeholder_cities"
        ),
    )
    return join_lookup(
        user_counts, users.selectExpr("id", "true AS is_known"), {"id": "user_id"}
    ).selectExpr(
        "* EXCEPT (user_id, is_known)",
        "if(user_id IS NULL, event_count, 0) AS anonymous_events",
        "if(user_id IS NOT NULL AND is_known IS NULL, event_count, 0) AS orphan_events",
    )
