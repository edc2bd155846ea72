"""Entity resolution jobs: detect duplicate users, brands and products, and merge duplicate users."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.numbers import total
from tableprep.functions.text import comparable
from tableprep.jobs import job
from tableprep.operators.constraints import require_empty
from tableprep.operators.frames import repartition_by_keys
from tableprep.operators.graphs import cluster_by_shared_keys
from tableprep.operators.integrity import ForeignKey, key_usage, merge_parents
from tableprep.operators.joins import join_lookup
from tableprep.operators.similarity import find_near_duplicates, one_edit_keys
from tableprep.plans.shop import (
    EVENT_USER_FK,
    LINE_USER_FK,
    ORDER_USER_FK,
    get_declared_keys,
    load_tables,
)
from tableprep.sources.scratch import materialize
from tableprep.sources.store import Release, TableStore
from tableprep.sources.tables import SourceTables

# Two accounts are duplicates if they match on every column in any one of these groups.
IDENTIFYING_COLUMNS = (
    ("email",),
    ("first_name", "last_name", "street_address", "postal_code"),
)

# Below this length, names one edit apart are more likely distinct brands than a typo.
MIN_FUZZY_MATCH_LENGTH = 6

RELISTING_SIMILARITY = Fraction(4, 5)

# Foreign keys to users, keyed by the output column that counts their reassigned rows.
_USER_KEYS = {
    "moved_orders": ORDER_USER_FK,
    "moved_lines": LINE_USER_FK,
    "moved_events": EVENT_USER_FK,
}


@job
def duplicate_user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that match on email or on name and address, directly or transitively."""
    match_keys = []
    for columns in IDENTIFYING_COLUMNS:
        values = F.array(*map(comparable, columns))
        match_keys.append(F.when(~F.array_contains(values, ""), F.to_json(values)))
    users = load_tables(spark, data_dir)["shop_users"].select(
        "id", F.array(*match_keys).alias("links")
    )
    clustered = cluster_by_shared_keys(users, "id", "links")
    clusters = clustered.groupBy("cluster").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_lookup(clustered, clusters, ["cluster"]).selectExpr(
        "id AS user_id", "cluster_id", "cluster_size"
    )


@job
def merge_duplicate_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate accounts into the one with the lowest id, reassigning their orders, lines and events.

    In a stored database, all other tables that reference users are updated too. The changes commit atomically, and
    only if they create no new orphans. Removed accounts are archived in ``reports/merged_users``. Returns each removed
    account with its ``survivor_id`` and reassigned row counts.
    """
    tables = load_tables(spark, data_dir)
    keys = _get_user_foreign_keys(tables)
    duplicate_accounts = duplicate_user_clusters(spark, data_dir).filter(
        "user_id != cluster_id"
    )
    survivor_mapping = materialize(
        duplicate_accounts.selectExpr("user_id AS id", "cluster_id AS survivor_id")
    )
    usage = materialize(key_usage(tables, keys))

    draft = TableStore(spark, output_dir).draft()
    written = draft.write(merge_parents(tables, keys, "shop_users", survivor_mapping))
    draft.upsert(
        "reports/merged_users",
        tables["shop_users"].join(survivor_mapping, "id"),
        ["id"],
    )
    new_orphans = (
        key_usage(written, keys)
        .filter("NOT has_parent")
        .subtract(usage.filter("NOT has_parent"))
    )
    require_empty(new_orphans, "merging left rows without their user")
    draft.commit()

    reassigned_counts = [
        total(
            F.when(F.col("child_table") == key.child_table, F.col("child_rows"))
        ).alias(name)
        for name, key in _USER_KEYS.items()
    ]
    return (
        join_lookup(survivor_mapping, usage, {"value": "id"})
        .groupBy(F.col("id").alias("user_id"), "survivor_id")
        .agg(*reassigned_counts)
    )


def _get_user_foreign_keys(tables: SourceTables | Release) -> list[ForeignKey]:
    """Return the declared foreign keys to users, plus the undeclared ``user_id`` keys of a release's derived tables."""
    keys = {
        key for key in get_declared_keys(tables) if key.parent_table == "shop_users"
    }
    if isinstance(tables, Release):
        tables_with_user_id = [
            name
            for name in tables
            if "/" not in name and "user_id" in tables[name].columns
        ]
        keys |= {
            ForeignKey(name, "user_id", "shop_users") for name in tables_with_user_id
        }
    return sorted(keys)


@job
def brand_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster brand misspellings before building the dimension, using the most frequent spelling as canonical."""
    products = load_tables(spark, data_dir)["products"].filter(
        F.col("brand").isNotNull()
    )
    brands = products.groupBy("brand").agg(F.count("*").alias("product_count"))
    brands = materialize(brands.withColumn("form", comparable("brand")))
    normalized_names = repartition_by_keys(brands.select("form"), "form").distinct()
    normalized_names = normalized_names.withColumn(
        "links", one_edit_keys(F.col("form"), MIN_FUZZY_MATCH_LENGTH)
    )
    clustered = join_lookup(
        brands, cluster_by_shared_keys(normalized_names, "form", "links"), ["form"]
    )
    clusters = clustered.groupBy("cluster").agg(
        F.min(F.struct(-F.col("product_count"), "brand"))["brand"].alias("canonical"),
        F.count("*").alias("cluster_size"),
    )
    return join_lookup(clustered, clusters, ["cluster"]).drop("form", "cluster")


@job
def similar_product_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate products by name similarity and pair each with an earlier listing."""
    return find_near_duplicates(
        load_tables(spark, data_dir)["products"], "name", RELISTING_SIMILARITY
    )
