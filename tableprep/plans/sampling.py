"""Referentially consistent sampling of the shop database, for testing data fixes and schema changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.numbers import total
from tableprep.jobs import job
from tableprep.operators.integrity import check_foreign_keys
from tableprep.operators.joins import join_lookup
from tableprep.plans.shop import SOURCE_KEYS, load_tables
from tableprep.sources.store import TableStore

_HASH_BUCKETS = 1_000_000


@job
def sample_consistent_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a sample of users (10% by default) with all their child rows and every row those reference.

    Users are sampled by a seeded hash of their id, so reruns select the same users. Foreign key violations in the
    source are not repaired and are counted in ``reports/sample_keys``. Returns row counts for each sampled user.
    """
    tables = load_tables(spark, data_dir)
    sample = TableStore(spark, output_dir).draft()

    def sample_by_user(table: str, user_column: str) -> DataFrame:
        return tables[table].filter(
            F.pmod(F.xxhash64(F.lit(seed), user_column), _HASH_BUCKETS)
            < share * _HASH_BUCKETS
        )

    def filter_by_ids(table: str, ids: DataFrame) -> DataFrame:
        return tables[table].join(ids.toDF("id").distinct(), "id", "semi")

    users = sample_by_user("shop_users", "id")
    # Filtering on the same hash selects the child rows without a shuffle. The semi join only drops orphan rows.
    child_tables = {
        table: join_lookup(
            sample_by_user(table, "user_id"),
            users.select("id"),
            {"id": "user_id"},
            "semi",
        )
        for table in ("shop_orders", "web_events")
    }
    sample.write(
        {
            "shop_users": users,
            **child_tables,
            "distribution_centers": tables["distribution_centers"],
        }
    )
    orders = sample["shop_orders"]
    sample.write(
        {
            "order_items": join_lookup(
                tables["order_items"], orders.select("id"), {"id": "order_id"}, "semi"
            )
        }
    )
    lines = sample["order_items"]
    sample.write(
        {
            "inventory_items": filter_by_ids(
                "inventory_items", lines.select("inventory_item_id")
            )
        }
    )
    product_ids = lines.select("product_id").union(
        sample["inventory_items"].select("product_id")
    )
    sample.write({"products": filter_by_ids("products", product_ids)})
    sample.write({"reports/sample_keys": check_foreign_keys(sample, SOURCE_KEYS)})
    sample.commit()

    orders_with_counts = orders.join(
        lines.groupBy(F.col("order_id").alias("id")).count(), "id", "left"
    )
    row_counts = (
        orders_with_counts.selectExpr(
            "user_id", "1 AS order_count", "count AS line_count", "0 AS event_rows"
        )
        .union(sample["web_events"].selectExpr("user_id", "0", "0", "1"))
        .union(sample["shop_users"].selectExpr("id", "0", "0", "0"))
    )
    return row_counts.groupBy("user_id").agg(
        *(total(name).alias(name) for name in row_counts.columns[1:])
    )
