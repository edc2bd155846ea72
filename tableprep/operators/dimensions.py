"""Extraction of repeated strings into ``(id, name)`` dimension tables referenced by surrogate key."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.functions.text import normalize_text
from tableprep.operators.duplicates import most_common
from tableprep.operators.frames import union_with_label
from tableprep.operators.joins import join_lookup

# Maximum length of a dimension member name, in characters.
MAX_NAME_LENGTH = 255

# Ids are assigned within 16 ** 3 buckets, based on the leading hex digits of each member's hash.
_BUCKET_DIGITS = 3


def extract_dimension(
    df: DataFrame, column: str, folded: bool = False, weight: str | None = None
) -> DataFrame:
    """Build an ``(id, name)`` dimension from a column's distinct values, with consecutive ids starting at 1.

    Values are compared exactly. Nulls and values longer than ``MAX_NAME_LENGTH`` are excluded. Ids are deterministic
    for a given set of names regardless of partitioning, so task retries and reruns produce the same result.

    With ``folded``, variants that differ only in case or trailing spaces are merged into one member, named after
    the most frequent variant. Frequencies are weighted by the ``weight`` column, if given.
    """
    return get_new_members(None, df, column, folded, weight)


def extract_folded_dimension(df: DataFrame, column: str) -> DataFrame:
    """Build a case-folded dimension with each member's ``folded`` name, number of ``spellings`` and ``row_count``."""
    return _assign_surrogate_keys(
        _folded_members(_extract_member_names(df, column)), "folded"
    )


def extend_dimension(
    dimension: DataFrame,
    df: DataFrame,
    column: str,
    folded: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Append the column's new values using the rules of ``extract_dimension``. Existing members are unchanged."""
    return dimension.unionByName(get_new_members(dimension, df, column, folded, weight))


def get_new_members(
    dimension: DataFrame | None,
    df: DataFrame,
    column: str,
    folded: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Return only the rows ``extend_dimension`` adds, with ids after the current max, for an incremental append."""
    key, max_id = "folded" if folded else "name", 0
    members_df = (
        _folded_members(_extract_member_names(df, column, weight), weight)
        if folded
        else _extract_member_names(df, column).distinct()
    )
    if dimension is not None:
        members_df = members_df.join(
            dimension.withColumn("folded", normalize_text("name")), key, "left_anti"
        )
        max_id = dimension.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return _assign_surrogate_keys(members_df, key, max_id).select("id", "name")


def encode_dimensions(
    df: DataFrame, dimensions: Mapping[str, DataFrame], folded: bool = False
) -> DataFrame:
    """Replace each listed column with ``<column>_id``, which is null for values missing from the dimension.

    Set ``folded`` for dimensions from ``extract_folded_dimension``.
    """
    for column, dimension in dimensions.items():
        members_df = dimension.select(
            _form("name", folded).alias("name"), F.col("id").alias(f"{column}_id")
        )
        df = join_lookup(df, members_df, {"name": _form(column, folded)}).drop(column)
    return df


def decode_dimensions(df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Restore each listed column by looking up the name for ``<column>_id`` in its dimension."""
    for column, dimension in dimensions.items():
        df = join_lookup(
            df,
            dimension.select("id", F.col("name").alias(column)),
            {"id": f"{column}_id"},
        )
    return df


def find_unmatched_values(
    df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    folded: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Return ``column_name``, ``value`` and ``row_count`` for values that encode to a null id, including nulls."""
    unmatched_by_column = {}
    for column, dimension in dimensions.items():
        members_df = dimension.select(_form("name", folded).alias("_form"))
        unmatched_df = df.join(
            members_df, _form(column, folded) == F.col("_form"), "left_anti"
        )
        unmatched_by_column[column] = unmatched_df.select(
            F.col(column).alias("value"), *([weight] if weight else [])
        )
    return (
        union_with_label(unmatched_by_column, "column_name")
        .groupBy("column_name", "value")
        .agg(_row_count(weight).alias("row_count"))
    )


def _form(column: str, folded: bool) -> Column:
    """Return the join key. Length is checked first, as normalizing could shorten an oversized value into a match."""
    return (
        F.when(F.length(column) <= MAX_NAME_LENGTH, normalize_text(column))
        if folded
        else F.col(column)
    )


def _row_count(weight: str | None) -> Column:
    return F.sum(weight) if weight else F.count("*")


def _extract_member_names(
    df: DataFrame, column: str, weight: str | None = None
) -> DataFrame:
    names_df = df.select(F.col(column).alias("name"), *([weight] if weight else []))
    return names_df.filter(F.length("name") <= MAX_NAME_LENGTH)


def _folded_members(names_df: DataFrame, weight: str | None = None) -> DataFrame:
    # This no-op filter makes both branches of surrogate key assignment depend on the counts, so they share one scan.
    variants_df = (
        names_df.groupBy("name")
        .agg(_row_count(weight).alias("count"))
        .filter("count >= 0")
    )
    return most_common(
        variants_df.withColumn("folded", normalize_text("name")),
        ["folded"],
        "name",
        weight="count",
    ).select(
        "name",
        "folded",
        F.col("candidates").alias("spellings"),
        F.col("total_votes").alias("row_count"),
    )


def _assign_surrogate_keys(
    members_df: DataFrame, key: str, id_offset: Column | int = 0
) -> DataFrame:
    """Assign consecutive ids starting at ``id_offset + 1``, ordered by the hash of ``key``.

    Hashing distributes rows evenly across buckets even when names are similar. Each bucket is numbered
    independently, and only the bucket sizes go through a single task to compute cumulative offsets.
    """
    bucketed_df = members_df.withColumn(
        "_bucket", F.substring(F.md5(key), 1, _BUCKET_DIGITS)
    )
    bucket_sizes_df = bucketed_df.groupBy("_bucket").count().coalesce(1)
    offset_window = Window.partitionBy(F.length("_bucket")).orderBy("_bucket")
    offsets_df = bucket_sizes_df.select(
        "_bucket",
        (F.sum("count").over(offset_window) - F.col("count")).alias("_offset"),
    )
    position = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(F.md5(key), key)
    )
    # Safe to broadcast: there are at most 4,096 offsets. Use a left join because Spark would infer a filter from
    # an inner join that hashes every source row and prevents the two sides from sharing one scan.
    numbered_df = bucketed_df.withColumn("_position", position).join(
        F.broadcast(offsets_df), "_bucket", "left"
    )
    return numbered_df.select(
        (F.col("_offset") + F.col("_position") + id_offset).cast("int").alias("id"),
        *members_df.columns,
    )
