"""Quarantine of orphan rows and their dependents, so that the remaining rows satisfy all foreign keys."""

from collections.abc import Callable, Mapping, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.operators.integrity import ForeignKey, orphan_values
from tableprep.operators.joins import join_lookup
from tableprep.sources.tables import Tables


def drop_orphans(tables: Tables, keys: Sequence[ForeignKey]) -> dict[str, DataFrame]:
    """Return the same valid rows as ``split_orphans``, lazily. Use this when quarantined rows aren't needed."""
    valid_tables = dict(tables)
    for name in _build_dependency_sorter(tables, keys).static_order():
        for key in (key for key in keys if key.child_table == name):
            parent_keys_df = valid_tables[key.parent_table].select(
                key.parent_column, F.lit(True).alias("_has_parent")
            )
            joined_df = join_lookup(
                valid_tables[name],
                parent_keys_df,
                {key.parent_column: key.child_column},
            )
            valid_tables[name] = joined_df.filter(
                F.col(key.child_column).isNull() | F.col("_has_parent")
            ).drop("_has_parent")
    return valid_tables


def split_orphans(
    tables: Tables,
    keys: Sequence[ForeignKey],
    key_stats_df: DataFrame,
    save: Callable[[Tables], Tables],
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Return the valid rows of every table, and the quarantined rows of every table that has a foreign key.

    A quarantined row lists its ``failed_keys``, each with ``column_name``, ``key_value`` and ``reason``:
    ``missing_parent`` or ``quarantined_parent``. Keys must reference unique columns and must not form a cycle.

    ``key_stats_df`` is the ``aggregate_key_usage`` output for the tables. Parents are processed before their
    children, and ``save`` persists the quarantined rows at each dependency level. Tables are therefore joined only
    to their invalid key values, which are usually few enough to broadcast, and never to the full parent table.
    """
    valid_tables = dict(tables)
    quarantined_tables = {}
    sorter = _build_dependency_sorter(tables, keys)
    sorter.prepare()
    while sorter.is_active():
        level = sorter.get_ready()
        level_orphans = {}
        for name in level:
            invalid_values = {
                key: _find_invalid_key_values(key, key_stats_df, quarantined_tables)
                for key in keys
                if key.child_table == name
            }
            for key, values_df in invalid_values.items():
                valid_tables[name] = join_lookup(
                    valid_tables[name],
                    values_df,
                    {"key_value": key.child_column},
                    "anti",
                )
            if invalid_values:
                level_orphans[name] = _with_failed_keys(tables[name], invalid_values)
        quarantined_tables.update(save(level_orphans))
        sorter.done(*level)
    return valid_tables, quarantined_tables


def find_orphan_rows(
    batch_df: DataFrame,
    keys: Sequence[ForeignKey],
    valid_tables: Tables,
    quarantined_tables: Tables,
) -> DataFrame:
    """Return the rows of a small batch that violate a foreign key to ``valid_tables``, with their ``failed_keys``.

    Each parent table is filtered to the key values in the batch, so it is scanned but not shuffled.
    """
    invalid_values = {}
    for key in keys:
        batch_keys_df = (
            batch_df.select(F.col(key.child_column).alias("key_value"))
            .dropna()
            .distinct()
        )
        parent_key = F.col(key.parent_column).alias("key_value")
        missing_df = batch_keys_df.join(
            valid_tables[key.parent_table]
            .select(parent_key)
            .join(batch_keys_df, "key_value", "semi"),
            "key_value",
            "anti",
        )
        quarantined_df = quarantined_tables.get(
            key.parent_table, valid_tables[key.parent_table].limit(0)
        )
        reasons_df = quarantined_df.select(
            parent_key, F.lit("quarantined_parent").alias("reason")
        )
        invalid_values[key] = missing_df.join(reasons_df, "key_value", "left").fillna(
            {"reason": "missing_parent"}
        )
    return _with_failed_keys(batch_df, invalid_values)


def _build_dependency_sorter(
    tables: Tables, keys: Sequence[ForeignKey]
) -> TopologicalSorter:
    return TopologicalSorter(
        {
            name: [key.parent_table for key in keys if key.child_table == name]
            for name in tables
        }
    )


def _find_invalid_key_values(
    key: ForeignKey, key_stats_df: DataFrame, quarantined_tables: Tables
) -> DataFrame:
    invalid_df = orphan_values(key_stats_df, key).select(
        "orphan_value", F.lit("missing_parent")
    )
    if key.parent_table in quarantined_tables:
        invalid_df = invalid_df.union(
            quarantined_tables[key.parent_table].select(
                key.parent_column, F.lit("quarantined_parent")
            )
        )
    return invalid_df.toDF("key_value", "reason")


def _with_failed_keys(
    df: DataFrame, invalid_values: Mapping[ForeignKey, DataFrame]
) -> DataFrame:
    failure_cols = [f"_failure_{index}" for index in range(len(invalid_values))]
    flagged_df = df
    for failure_col, (key, values_df) in zip(failure_cols, invalid_values.items()):
        detail = F.struct(
            F.lit(key.child_column).alias("column_name"), "key_value", "reason"
        )
        flagged_df = join_lookup(
            flagged_df,
            values_df.select("key_value", detail.alias(failure_col)),
            {"key_value": key.child_column},
        )
    failed_df = flagged_df.filter(F.coalesce(*failure_cols).isNotNull())
    return failed_df.select(
        *df.columns, F.array_compact(F.array(*failure_cols)).alias("failed_keys")
    )
