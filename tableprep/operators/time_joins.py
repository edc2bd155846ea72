"""As-of and nearest-timestamp joins.

Both tables are unioned and sorted by time within each key, and each row is matched against its neighbours. The cost
is linear in the row count, whereas a range join would produce every pair within the tolerance for a hot key.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.operators.duplicates import deduplicate
from tableprep.operators.ordering import with_neighbour_values


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_column: str,
    tolerance: timedelta,
    tie: str,
) -> DataFrame:
    """Join each distinct ``left`` row to the latest ``right`` row at or before its timestamp, added as ``match``.

    The match must have the same key and be at most ``tolerance`` earlier. Timestamp ties go to the highest ``tie``.
    ``match`` is null if no row qualifies, or if the left row's key or timestamp is null.
    """
    rows = _with_neighbour_rows(left, right, key, time_column, tie, look_ahead=False)
    return rows.select(
        "_left.*",
        _match_within_tolerance("_before", time_column, tolerance).alias("match"),
    )


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_column: str,
    tolerance: timedelta,
    tie: str,
) -> DataFrame:
    """Like ``asof_join``, but match the nearest row in either direction, breaking ties by the lowest ``tie``."""
    rows = _with_neighbour_rows(
        left,
        deduplicate(right, [key, time_column], [tie]),
        key,
        time_column,
        tie,
        look_ahead=True,
    )
    ranked_candidates = []
    for side in ("_before", "_after"):
        candidate = _match_within_tolerance(side, time_column, tolerance)
        rank = F.struct(
            _time_distance(side, time_column).alias("distance"),
            candidate[tie].alias("tie"),
            candidate.alias("row"),
        )
        ranked_candidates.append(F.when(candidate.isNotNull(), rank))
    return rows.select("_left.*", F.least(*ranked_candidates)["row"].alias("match"))


def _with_neighbour_rows(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_column: str,
    tie: str,
    look_ahead: bool,
) -> DataFrame:
    """Return each left row as ``_left``, with the closest right rows ``_before`` and, if ``look_ahead``, ``_after``."""
    left_rows = left.selectExpr(
        key, time_column, "true AS _asks", "xxhash64(*) AS _hash", "struct(*) AS _left"
    )
    right_rows = right.selectExpr(
        key, time_column, "false AS _asks", f"{tie} AS _tie", "struct(*) AS _right"
    )
    timeline = left_rows.unionByName(right_rows, allowMissingColumns=True).filter(
        F.col(key).isNotNull()
    )
    # On equal timestamps, right rows sort first so they count as preceding, and the hash lets many tied left rows be
    # split into blocks. Null timestamps sort before all others and never match because their distance is null.
    with_neighbours = with_neighbour_values(
        timeline,
        [key],
        [time_column, "_asks", "_tie", "_hash"],
        previous={"_before": F.col("_right")},
        following={"_after": F.col("_right")} if look_ahead else None,
    )
    null_key_rows = left_rows.filter(F.col(key).isNull()).distinct()
    return with_neighbours.filter("_asks").unionByName(
        null_key_rows, allowMissingColumns=True
    )


def _time_distance(side: str, time_column: str) -> Column:
    return F.abs(F.col(side)[time_column] - F.col(time_column))


def _match_within_tolerance(
    side: str, time_column: str, tolerance: timedelta
) -> Column:
    return F.when(_time_distance(side, time_column) <= F.lit(tolerance), F.col(side))
