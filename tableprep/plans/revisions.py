"""Jobs that compare table store releases and revert repairs after review."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.jobs import job
from tableprep.operators.frames import union_with_label
from tableprep.operators.revisions import compare_versions, revert_changes
from tableprep.plans.repairs import CHANGE_LOG_TABLE, LOGGED_COLUMNS, REPAIR_RULES
from tableprep.plans.shop import LINE_KEY, PURCHASE_SESSIONS_TABLE, SALES_MART_TABLE
from tableprep.sources.store import TableStore
from tableprep.sources.tables import Tables, select_tables

# Key columns for stored tables that have neither an id column nor an upsert key.
_ROW_KEYS = {
    "brand_overrides": ["product_id"],
    "product_exports": ["line_id"],
    "regional_sales": ["state", "status"],
    PURCHASE_SESSIONS_TABLE: ["session_id"],
    SALES_MART_TABLE: list(LINE_KEY),
}


def count_changes(
    before: Tables, after: Tables, row_keys: Mapping[str, Sequence[str]] = _ROW_KEYS
) -> DataFrame:
    """Return the ``row_count`` per ``table_name``, ``change`` type and set of ``changed_columns``.

    Rows are matched on the table's ``row_keys`` (``id`` by default), or on all common columns if a key is missing.
    If a table exists on only one side, all its rows count as added or removed.
    """
    changes = {}
    for name in {**before, **after}:
        old_df = before[name] if name in before else after[name].limit(0)
        new_df = after[name] if name in after else before[name].limit(0)
        common_columns = [
            column for column in old_df.columns if column in new_df.columns
        ]
        keys = row_keys.get(name, ["id"])
        changes[name] = compare_versions(
            old_df, new_df, keys if set(keys) <= set(common_columns) else common_columns
        ).select(
            "change", F.array_join("changed_columns", ",").alias("changed_columns")
        )
    return (
        union_with_label(changes)
        .groupBy("table_name", "change", "changed_columns")
        .agg(F.count("*").alias("row_count"))
    )


@job
def compare_releases(
    spark: SparkSession, store_dir: str, earlier: int = 0, later: int = 0
) -> DataFrame:
    """Count the rows that were added, removed and changed in each table between two releases of a store.

    Defaults to the current and previous releases. Report, quarantine and state tables are excluded.
    """
    store = TableStore(spark, store_dir)
    latest = store.current().number
    later = later or latest
    earlier = earlier or later - 1
    if not (1 <= earlier <= latest and 1 <= later <= latest):
        raise ValueError(
            f"can't compare release {earlier} with {later}: {store.root} has {latest}"
        )
    releases = store.release(earlier), store.release(later)
    before, after = (
        select_tables(release, [name for name in release if "/" not in name])
        for release in releases
    )
    if not (before or after):
        raise ValueError(
            f"releases {earlier} and {later} of {store.root} hold only reports"
        )
    upsert_keys = {
        name: keys
        for release in releases
        for name in release
        if (keys := release.key_columns(name))
    }
    return count_changes(before, after, _ROW_KEYS | upsert_keys)


@job
def undo_cleaning(
    spark: SparkSession, store_dir: str, rules: Sequence[str] = REPAIR_RULES
) -> DataFrame:
    """Restore the names, brands and cities replaced by the given cleaning rules, and commit a new release.

    The store must contain cleaned tables and the output of ``cleaning_change_log``. Values edited since cleaning
    are preserved. Returns change counts for the new release in the same format as ``compare_releases``.
    """
    if unknown_rules := set(rules) - set(REPAIR_RULES):
        raise ValueError(
            f"unknown rules {sorted(unknown_rules)}; cleaning has {REPAIR_RULES}"
        )
    draft = TableStore(spark, store_dir).draft()
    change_log = draft[CHANGE_LOG_TABLE].filter(F.col("rule_name").isin(list(rules)))
    cleaned = select_tables(draft, [name for name in LOGGED_COLUMNS if name in draft])
    if not cleaned:
        raise ValueError(f"{store_dir} has none of the tables {list(LOGGED_COLUMNS)}")
    restored = draft.write(
        {
            name: revert_changes(
                df, change_log.filter(F.col("table_name") == name), LOGGED_COLUMNS[name]
            )
            for name, df in cleaned.items()
        }
    )
    draft.commit()
    return count_changes(cleaned, restored)
