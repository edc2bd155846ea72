"""Market basket analysis of co-occurring items, such as products in orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.operators.frames import repartition_by_keys
from tableprep.operators.joins import join_lookup, force_shuffle_join
from tableprep.sources.scratch import materialize

# Large baskets are salted into tiles of about this many items to spread the self-join across tasks.
_TILE_ITEMS = 256


def recurring_pairs(df: DataFrame, basket: str, item: str) -> DataFrame:
    """Find the exact set of item pairs, ``item_a`` < ``item_b``, that co-occur in at least two baskets.

    Returns each pair with ``baskets_both``, ``baskets_a``, ``baskets_b`` and ``lift``. Rows with a null basket or
    item are ignored.

    A full self-join would be quadratic in the size of the largest basket, so each item is excluded from its own
    largest basket. If a pair shares two baskets, the smaller one is not the largest for either item, so every
    recurring pair is still found. One lookup per pair then adds back the basket that may have been excluded.
    The largest basket therefore generates no pairs, and the second largest only pairs that are in the result.
    """
    basket_items = (
        df.select(F.col(basket).alias("basket"), F.col(item).alias("item"))
        .dropna()
        .distinct()
    )
    basket_items = materialize(basket_items)
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    item_stats = (
        join_lookup(basket_items, basket_sizes, ["basket"], "inner")
        .groupBy("item")
        .agg(
            F.count("*").alias("baskets"),
            F.max(F.struct("size", "basket")).alias("largest"),
        )
    )
    remaining = join_lookup(basket_items, item_stats, ["item"], "inner").filter(
        "basket != largest.basket"
    )
    pairs = _pair_counts(
        materialize(
            remaining.select(
                "basket", F.struct("item", "baskets", "largest").alias("a")
            )
        )
    )

    # Only the smaller of the two excluded baskets can contain both items.
    a_is_smaller = F.col("a.largest") <= F.col("b.largest")
    excluded_keys = {
        "basket": F.when(a_is_smaller, F.col("a.largest.basket")).otherwise(
            F.col("b.largest.basket")
        ),
        "item": F.when(a_is_smaller, F.col("b.item")).otherwise(F.col("a.item")),
    }
    pair_counts = join_lookup(
        pairs, basket_items.withColumn("restored", F.lit(1)), excluded_keys
    ).selectExpr(
        "a.item AS item_a",
        "b.item AS item_b",
        "count + coalesce(restored, 0) AS baskets_both",
        "a.baskets AS baskets_a",
        "b.baskets AS baskets_b",
    )
    total_baskets = basket_sizes.agg(F.count("*").cast("double")).scalar()
    lift = (
        total_baskets
        * F.col("baskets_both")
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return pair_counts.filter("baskets_both >= 2").withColumn("lift", lift)


def _pair_counts(df: DataFrame) -> DataFrame:
    """Count the baskets shared by each pair ``a`` < ``b``, using a salted self-join of ``(basket, a)`` rows."""
    sizes = df.groupBy("basket").count().filter("count > 1")
    tiled = join_lookup(
        df,
        sizes.selectExpr("basket", f"ceil(count / {_TILE_ITEMS}) AS tiles"),
        ["basket"],
        "inner",
    )
    replicated = tiled.selectExpr(
        "basket", "a", "explode(sequence(0, tiles - 1)) AS tile"
    )
    salted = tiled.selectExpr(
        "basket", "a AS b", "pmod(xxhash64(a.item), tiles) AS tile"
    )
    keys = ["basket", "tile"]
    pairs = force_shuffle_join(repartition_by_keys(replicated, *keys)).join(
        repartition_by_keys(salted, *keys), keys
    )
    return pairs.filter("a.item < b.item").groupBy("a", "b").count()
