"""Recommend products based on each user's purchase history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprep.operators.duplicates import explode_range
from tableprep.operators.joins import join_lookup, join_exploded_with_lookup
from tableprep.operators.ordering import with_row_number
from tableprep.sources.scratch import materialize

# Pseudocount of purchases that smooths each user's affinities toward the global purchase distribution.
_PRIOR_PURCHASES = 2.0

_ALL_PRODUCTS = "all"


def recommend(purchases: DataFrame, products: DataFrame, top_k: int) -> DataFrame:
    """Return each user's ``top_k`` unpurchased products as ``user_id``, ``list_rank`` and ``product_id``.

    ``purchases`` has ``user_id`` and ``product_id``, and ``products`` has ``product_id`` and ``category``. A
    product's score is the user's share of purchases in its category times its share of that category's sales.

    To avoid a user-product cross join, products are ranked by popularity within groups: one per category, and one
    for all products. If a user has bought n products in a group, their best unpurchased products are guaranteed to
    be among its first n + ``top_k``, so only those candidates are scored.
    """
    user_products = materialize(
        join_lookup(purchases, products, ["product_id"], "inner").distinct()
    )
    sales = user_products.groupBy("product_id").agg(F.count("*").alias("buyers"))
    groups = materialize(
        _explode_product_groups(
            products.join(sales, "product_id", "left").fillna({"buyers": 0})
        )
    )
    ranked = with_row_number(
        groups.withColumn("rank", -F.col("buyers")),
        ["shelf"],
        ["rank", "product_id"],
        "position",
    )

    # All users join to the same few top positions. Materialize only those so they can be broadcast.
    affinities = materialize(_compute_user_affinities(user_products, groups))
    rank_cutoffs = affinities.groupBy("shelf").agg(
        (F.max("owned") + top_k).alias("depth")
    )
    candidates = join_lookup(ranked, rank_cutoffs, ["shelf"], "inner").filter(
        "position <= depth"
    )
    candidates = materialize(
        candidates.select("shelf", "position", "product_id", "buyers")
    )

    user_positions = explode_range(
        affinities, F.lit(1), F.col("owned") + top_k, "position"
    )
    pair_keys = ["user_id", "product_id"]
    scored = (
        join_exploded_with_lookup(user_positions, candidates, ["shelf", "position"])
        .groupBy(*pair_keys)
        .agg(F.max(F.col("taste") * F.col("buyers")).alias("score"))
        .join(user_products, pair_keys, "anti")
    )
    # Spark also applies the rank filter before the shuffle, so each task only shuffles its top rows per user.
    list_rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    )
    return scored.select("user_id", list_rank.alias("list_rank"), "product_id").filter(
        F.col("list_rank") <= top_k
    )


def _explode_product_groups(df: DataFrame) -> DataFrame:
    """Explode each row into its product groups (``shelf``): all products, and its category if it has one."""
    groups = F.array(F.lit(_ALL_PRODUCTS), F.concat(F.lit("category "), "category"))
    return df.withColumn("shelf", F.explode(F.array_compact(groups))).drop("category")


def _compute_user_affinities(
    user_products: DataFrame, product_groups: DataFrame
) -> DataFrame:
    """Compute the purchased product count (``owned``) and affinity (``taste``) per user and product group.

    A product's score is this affinity times its number of buyers.
    """
    counts = (
        _explode_product_groups(user_products)
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("owned"))
    )
    group_sales = product_groups.groupBy("shelf").agg(
        F.sum("buyers").alias("shelf_sales")
    )
    user_affinity = F.when(F.col("shelf") == _ALL_PRODUCTS, 0.0).otherwise(
        F.col("owned") / F.col("shelf_sales")
    )
    prior_affinity = user_products.agg(
        F.try_divide(F.lit(_PRIOR_PURCHASES), F.count("*"))
    ).scalar()
    return join_lookup(counts, group_sales, ["shelf"], "inner").withColumn(
        "taste", user_affinity + prior_affinity
    )
