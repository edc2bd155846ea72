"""Incremental merging of upsert and delete batches into a much larger table."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.operators.duplicates import deduplicate
from tableprep.operators.joins import join_lookup

CHANGE_COLUMNS = "_change_no int, _deleted boolean"

# Keys that differ only in the low _RANGE_BITS bits share a range. Above _MAX_RANGES, fall back to a single range.
_RANGE_BITS = 16
_MAX_RANGES = 64


def get_newer_records(
    changes_df: DataFrame,
    existing_df: DataFrame | None,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the latest record per key in ``changes_df``, unless ``existing_df`` has the same or a newer version.

    ``existing_df`` is first filtered to the changed keys, so it is scanned but not shuffled when the batch is small.
    """
    if existing_df is None:
        return deduplicate(changes_df, keys, version_cols, keep="last")
    matched_df = join_lookup(
        existing_df.select(*keys, *version_cols),
        changes_df.select(*keys).distinct(),
        keys,
        "semi",
        match_nulls=True,
    )
    candidates_df = changes_df.withColumn("_known", F.lit(False)).unionByName(
        matched_df.withColumn("_known", F.lit(True)), allowMissingColumns=True
    )
    return (
        deduplicate(candidates_df, keys, [*version_cols, "_known"], keep="last")
        .filter(~F.col("_known"))
        .drop("_known")
    )


def filter_by_key_ranges(
    df: DataFrame, key: str, key_values_df: DataFrame
) -> DataFrame:
    """Filter a large stored table to a few integer ``key`` ranges covering the single column of ``key_values_df``.

    If the table is stored sorted by that key, Parquet min/max statistics skip nearly all of it. An outlier key
    gets its own range so that it doesn't widen the others.
    """
    keys_df = key_values_df.toDF("key").dropna()
    bounds = (F.min("key"), F.max("key"))
    ranges = (
        keys_df.groupBy(F.shiftright("key", _RANGE_BITS))
        .agg(*bounds)
        .take(_MAX_RANGES + 1)
    )
    if len(ranges) > _MAX_RANGES:
        ranges = keys_df.agg(*bounds).collect()
    return df.filter(
        reduce(
            or_,
            (F.col(key).between(low, high) for *_, low, high in ranges),
            F.lit(False),
        )
    )


def flag_new_keys(
    batch_df: DataFrame, existing_df: DataFrame | None, key: str, output_col: str
) -> DataFrame:
    """Flag keys not in ``existing_df`` using a pruned scan. The batch must be materialized and unique by ``key``."""
    if existing_df is None:
        return batch_df.withColumn(output_col, F.lit(True))
    matched_keys_df = filter_by_key_ranges(
        existing_df.select(key), key, batch_df.select(key)
    ).join(batch_df.select(key), key, "semi")
    flagged_df = batch_df.join(
        matched_keys_df.withColumn(output_col, F.lit(False)), key, "left"
    )
    return flagged_df.select(
        *batch_df.columns, F.col(output_col).isNull().alias(output_col)
    )


def to_change_set(df: DataFrame, number: int, delete_col: str | None) -> DataFrame:
    """Tag rows as change set ``number``, marking those where ``delete_col`` is true as deletes."""
    is_deleted = F.col(delete_col).eqNullSafe(True) if delete_col else F.lit(False)
    data_cols = [column for column in df.columns if column != delete_col]
    return df.select(
        *data_cols, F.lit(number).alias("_change_no"), is_deleted.alias("_deleted")
    )


def drop_deleted_rows(changes_df: DataFrame) -> DataFrame:
    """Filter out deletes and drop the change metadata columns."""
    return changes_df.filter(~F.col("_deleted")).drop("_change_no", "_deleted")


def compact_changes(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compact multiple change sets into an equivalent one by keeping the latest change per key."""
    return deduplicate(changes_df, keys, ["_change_no"], keep="last")


def apply_changes(
    base_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the latest change for each key to the base table as an upsert or delete."""
    latest_df = compact_changes(changes_df, keys)
    unchanged_df = join_lookup(
        base_df, latest_df.select(*keys), keys, "anti", match_nulls=True
    )
    return unchanged_df.unionByName(drop_deleted_rows(latest_df))
