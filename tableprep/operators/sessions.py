"""Session analytics over an event log.

The log has the columns ``id``, ``session_id``, ``sequence_number``, ``event_type``, ``user_id`` and
``created_at``, which may be an unparsed string. Rows with the same ``id`` are duplicates and count once. A session
consists of the events sharing a non-null ``session_id``, ordered by ``sequence_number``, then ``id``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tableprep.functions.times import epoch_seconds_diff, parse_time
from tableprep.operators.joins import join_lookup
from tableprep.operators.ordering import BLOCK_COLUMN, with_neighbour_values
from tableprep.sources.scratch import materialize

EVENT_ORDER = ("sequence_number", "id")


def filter_session_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``session_id`` and ``sequence_number``."""
    return events.filter(
        F.col("session_id").isNotNull() & F.col("sequence_number").isNotNull()
    )


def first_event(*columns: str, where: Column | None = None) -> Column:
    """Aggregate to a struct of the sort keys and ``columns`` of a session's first event matching ``where``."""
    return F.min(_event_struct(columns, where))


def last_event(*columns: str, where: Column | None = None) -> Column:
    """Aggregate to a struct of the sort keys and ``columns`` of a session's last event matching ``where``."""
    return F.max(_event_struct(columns, where))


def purchase_sessions(
    events: DataFrame, goal: str = "purchase", start_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per session that reaches ``goal``, spanning its first event to its last goal event.

    ``time_taken`` is in wall-clock seconds and is negative if the timestamps are out of order. ``start_columns``
    are taken from the first event. This is a single aggregation that is insensitive to duplicates and arrival
    order, so it also supports streaming DataFrames.
    """
    to_timestamp = _make_time_parser(events)
    session_bounds = (
        filter_session_events(events)
        .groupBy("session_id")
        .agg(
            first_event("created_at", *start_columns).alias("first"),
            last_event(
                "created_at", "user_id", where=F.col("event_type") == goal
            ).alias("goal"),
        )
    )
    sessions = session_bounds.filter(F.col("goal").isNotNull()).select(
        "goal.user_id",
        "session_id",
        F.col("first.sequence_number").alias("start_seq_number"),
        to_timestamp("first.created_at").alias("start_time"),
        F.col("goal.sequence_number").alias("end_seq_number"),
        to_timestamp("goal.created_at").alias("purchase_time"),
        *(f"first.{column}" for column in start_columns),
    )
    return sessions.withColumn(
        "time_taken", epoch_seconds_diff(F.col("start_time"), F.col("purchase_time"))
    )


def time_to_purchase(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize ``time_taken`` overall (``breakdown`` "all") and for each ``segment`` of each ``by`` column."""
    segments = F.map_from_arrays(
        F.lit(["all", *by]), F.array(F.lit(None).cast("string"), *by)
    )
    exploded = sessions.select(
        "time_taken", F.explode(segments).alias("breakdown", "segment")
    )
    stats = exploded.groupBy("breakdown", "segment").agg(
        F.count("time_taken").alias("session_count"),
        F.avg("time_taken").alias("avg_seconds"),
        F.min("time_taken").alias("min_seconds"),
        F.max("time_taken").alias("max_seconds"),
    )
    return stats.filter(F.col("session_count") > 0)


def funnel_depth(
    events: DataFrame, steps: tuple[str, str, str], start_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute each session's ``depth``: how many of the three funnel steps it completes in order.

    Other events may occur between the steps. The earliest first step and the latest third step bound the widest
    possible span, so there is no need to compare adjacent events. A second pass looks for a second step inside
    that span, but only for sessions where that step occurs both before and after it.
    """
    is_first, is_second, is_third = (F.col("event_type") == step for step in steps)
    events = filter_session_events(events)
    spans = events.groupBy("session_id").agg(
        first_event(*start_columns).alias("start"),
        first_event(where=is_first).alias("opens"),
        first_event(where=is_second).alias("earliest"),
        last_event(where=is_second).alias("latest"),
        last_event(where=is_third).alias("closes"),
    )
    depth = (
        F.when(
            F.expr(
                "opens < earliest AND earliest < closes OR opens < latest AND latest < closes"
            ),
            3,
        )
        .when(F.col("opens") < F.col("latest"), 2)
        .when(F.col("opens").isNotNull(), 1)
        .otherwise(0)
    )
    ambiguous_span = F.when(
        F.expr("earliest < opens AND opens < closes AND closes < latest"),
        F.struct("opens", "closes"),
    )
    start_fields = (f"start.{column}" for column in start_columns)
    sessions = materialize(
        spans.select(
            "session_id",
            *start_fields,
            depth.alias("depth"),
            ambiguous_span.alias("doubt"),
        )
    )

    ambiguous_sessions = sessions.filter("doubt IS NOT NULL")
    second_steps = events.filter(is_second).select(
        "session_id", F.struct(*EVENT_ORDER).alias("position")
    )
    resolved_sessions = (
        join_lookup(second_steps, ambiguous_sessions, ["session_id"], "inner")
        .groupBy("session_id", *start_columns)
        .agg(
            F.expr(
                "max(if(doubt.opens < position AND position < doubt.closes, 3, depth)) AS depth"
            )
        )
    )
    return sessions.filter("doubt IS NULL").drop("doubt").unionByName(resolved_sessions)


def paths_to_goal(
    events: DataFrame, goal: str = "purchase", separator: str = ">"
) -> DataFrame:
    """Return ``event_path`` and ``event_count`` through the last ``goal`` event of each session that has one.

    The path skips null event types and collapses consecutive repeats into a single step. Steps are concatenated
    per block first, so only the path string, not the session's events, has to fit in a single task.
    """
    event_type = F.col("event_type")
    with_neighbours = with_neighbour_values(
        filter_session_events(events).select("session_id", *EVENT_ORDER, "event_type"),
        ["session_id"],
        EVENT_ORDER,
        previous={"type_before": event_type},
        following={"goal_ahead": F.when(event_type == goal, True)},
    )
    new_step = F.when(
        event_type.isNotNull() & ~event_type.eqNullSafe(F.col("type_before")),
        event_type,
    )

    def concat_ordered(text: Column, order_by: Sequence[str]) -> Column:
        parts = F.sort_array(
            F.collect_list(
                F.when(text.isNotNull(), F.struct(*order_by, text.alias("text")))
            )
        )
        return F.when(F.size(parts) > 0, F.array_join(parts["text"], separator))

    block_paths = (
        with_neighbours.filter((event_type == goal) | F.col("goal_ahead"))
        .groupBy("session_id", BLOCK_COLUMN)
        .agg(
            concat_ordered(new_step, EVENT_ORDER).alias("piece"),
            F.count("*").alias("event_count"),
        )
    )
    return block_paths.groupBy("session_id").agg(
        concat_ordered(F.col("piece"), [BLOCK_COLUMN]).alias("event_path"),
        F.sum("event_count").alias("event_count"),
    )


def count_sequence_errors(events: DataFrame) -> DataFrame:
    """Return each session's ``event_count`` and counts of five kinds of sequence error.

    ``null_numbers``, ``missing_numbers`` and ``repeated_numbers`` are checked against the sequence 1, 2, 3, etc.
    ``backward_steps`` counts events timestamped before their predecessor; ``extra_users`` counts users beyond the first.
    """
    seq_number = F.col("sequence_number")
    event_time = F.when(seq_number.isNotNull(), _make_time_parser(events)("created_at"))
    with_neighbours = with_neighbour_values(
        events.filter("session_id IS NOT NULL").select(
            "session_id", *EVENT_ORDER, "user_id", event_time.alias("time")
        ),
        ["session_id"],
        EVENT_ORDER,
        previous={"number_before": seq_number, "time_before": F.col("time")},
    )
    distinct_seq_count = F.count_if(
        (seq_number >= 1) & ~seq_number.eqNullSafe(F.col("number_before"))
    )
    return with_neighbours.groupBy("session_id").agg(
        F.count("*").alias("event_count"),
        F.count_if(seq_number.isNull()).alias("null_numbers"),
        (F.greatest(F.max(seq_number), F.lit(0)) - distinct_seq_count).alias(
            "missing_numbers"
        ),
        F.count_if(seq_number == F.col("number_before")).alias("repeated_numbers"),
        F.count_if(F.col("time") < F.col("time_before")).alias("backward_steps"),
        F.greatest(F.count_distinct("user_id") - 1, F.lit(0)).alias("extra_users"),
    )


def _event_struct(columns: Sequence[str], where: Column | None) -> Column:
    event = F.struct(*EVENT_ORDER, *columns)
    return event if where is None else F.when(where, event)


def _make_time_parser(events: DataFrame) -> Callable[[str], Column]:
    """Return a function that reads ``created_at`` as a timestamp, so parsing is deferred to the rows that need it."""
    return parse_time if events.schema["created_at"].dataType == StringType() else F.col
