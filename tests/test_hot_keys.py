"""Check skew-safe alternatives to windows and self-joins against brute force, with a third of the rows on one key."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tableprep.operators import baskets, similarity
from tableprep.operators.dependencies import (
    dependency_strengths,
    disagreement_lower_bounds,
)
from tableprep.operators.duplicates import drop_copies
from tableprep.operators.graphs import cluster_by_shared_keys, connected_components
from tableprep.operators.joins import join_lookup, join_lookup_where, force_shuffle_join
from tableprep.operators.ordering import (
    BLOCK_COLUMN,
    with_neighbour_values,
    with_row_number,
)
from tableprep.operators.quantiles import exact_percentiles
from tableprep.operators.sessions import funnel_depth
from tableprep.operators.similarity import find_near_duplicates, one_edit_keys
from tableprep.plans.shop import load_tables
from tableprep.session import session_settings
from tableprep.sources.tables import create_literal_df
from tests.support import assert_rows, get_physical_plan, rows, word_set


def make_skewed_df(spark, num_rows):
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id DIV 4 + 1) AS key", "xxhash64(id) AS noise"
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, skew_conf):
        df = make_skewed_df(spark, 60_000)
        result = (
            join_lookup(df, df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .max("noise", "count")
        )
        assert len(result.collect()) == 15_001
        assert "skew=true" in get_physical_plan(result)


@pytest.mark.parametrize(
    "threshold, is_split", [("10m", False), ("1k", True), ("-1", True)]
)
def test_large_lookup_joins_only_rows_matching_condition(spark, threshold, is_split):
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS found")
    needs_lookup = F.expr("if(id % 10 = 1, NULL, id % 10 = 0)")
    df = make_skewed_df(spark, 3_000).selectExpr("id", "nullif(key, 6) AS key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result = join_lookup_where(df, needs_lookup, lookup_df, ["key"])
        assert ("Union" in get_physical_plan(result)) == is_split
        assert rows(result) == rows(
            df.selectExpr("*", "if(id % 10 = 0 AND key < 500, -key, NULL)")
        )


def test_force_shuffle_join_prevents_broadcast_of_exploded_rows(spark):
    exploded_df = spark.range(1).selectExpr("explode(sequence(id, 100000000)) AS id")
    lookup_df = spark.range(10**9)
    assert "Broadcast" in get_physical_plan(
        join_lookup(exploded_df, lookup_df, ["id"], "inner")
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup(force_shuffle_join(exploded_df), lookup_df, ["id"], "inner")
    )


def test_hot_key_is_split_into_small_blocks(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = with_neighbour_values(
            make_skewed_df(spark, 450_000),
            ["key"],
            ["id"],
            previous={"before": F.col("id")},
        )
        correct_lag_count = F.expr("count_if(before = id - 3)")
        blocks = (
            result.filter("key = 0")
            .groupBy(BLOCK_COLUMN)
            .agg(F.count("*"), correct_lag_count)
            .collect()
        )
    assert max(size for _, size, _ in blocks) < 150_000 / 4
    assert sum(num_correct for _, _, num_correct in blocks) == 149_999


def test_neighbour_values_and_row_numbers_match_window_functions(spark, tiny_blocks):
    df = make_skewed_df(spark, 600).selectExpr(
        "id", "if(id % 7 = 0, NULL, key) AS key", "if(id % 150 < 9, id, NULL) AS value"
    )
    window = Window.partitionBy("key").orderBy("id")
    previous_value = F.last("value", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_value = F.first("value", ignorenulls=True).over(
        window.rowsBetween(1, Window.unboundedFollowing)
    )
    duplicated_df = df.union(df)
    result = with_neighbour_values(
        duplicated_df,
        ["key"],
        ["id"],
        {"before": F.col("value")},
        {"after": F.col("value")},
    )
    assert rows(result.drop(BLOCK_COLUMN)) == rows(
        df.select("*", previous_value, next_value)
    )
    assert rows(with_row_number(duplicated_df, ["key"], ["id"], "n")) == rows(
        df.select("*", F.row_number().over(window))
    )


def test_funnel_depth_for_every_short_session(spark):
    sessions = [
        "".join(steps)
        for length in range(1, 7)
        for steps in product("abc", repeat=length)
    ]
    events = [
        (session, i, i, step) for session in sessions for i, step in enumerate(session)
    ]

    def expected_depth(session: str) -> int:
        remaining = iter(session)
        return sum(step in remaining for step in "abc")

    df = create_literal_df(
        spark,
        events,
        "session_id string, sequence_number int, id int, event_type string",
    )
    assert_rows(
        funnel_depth(df, ("a", "b", "c")),
        [(session, expected_depth(session)) for session in sessions],
    )


def test_exact_percentiles_match_nearest_rank(spark):
    rng = random.Random(2)
    sizes = {None: 10, 1: 1, 2: 3_000}
    groups = {
        key: [rng.randint(-9_000, 60_000) // 7 * 7 for _ in range(size)]
        for key, size in sizes.items()
    }
    histogram = [
        (key, *entry)
        for key, values in groups.items()
        for entry in Counter(values).items()
    ]
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    result = exact_percentiles(
        create_literal_df(spark, histogram, "key int, value long, n long"),
        ["key"],
        "value",
        "n",
        percentiles,
    )
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(Fraction(len(values) * pct, 100)) - 1]
                for pct in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_rows(result, expected)


def test_connected_components_on_long_chain_star_and_pair(spark):
    edges_df = spark.range(3_000).selectExpr(
        "id AS a",
        "CASE WHEN id < 1000 THEN id + 1 WHEN id = 1000 THEN id ELSE 2000 END AS b",
    )
    labels_df = connected_components(
        edges_df.union(create_literal_df(spark, [(-1, -2), (-2, -1)], "a long, b long"))
    )
    assert_rows(
        labels_df.groupBy("component")
        .agg(F.min("node"), F.count("*"))
        .drop("component"),
        [(-2, 2), (0, 1_001), (1_001, 1_999)],
    )


def test_rows_sharing_hot_key_form_one_cluster(spark):
    df = make_skewed_df(spark, 30_000).selectExpr(
        "id", "array(if(key = 0, 'shared', NULL)) AS links"
    )
    sizes_df = (
        cluster_by_shared_keys(df, "id", "links")
        .groupBy("cluster")
        .agg(F.count("*").alias("size"))
    )
    assert_rows(sizes_df.groupBy("size").count(), [(10_000, 1), (1, 20_000)])


@pytest.mark.parametrize("block_gaps", [2, 3, 512])
def test_one_edit_keys_overlap_iff_edit_distance_is_one(spark, monkeypatch, block_gaps):
    monkeypatch.setattr(similarity, "_BLOCK_GAPS", block_gaps)
    texts = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("1🧵", repeat=length)
    ]

    def is_one_edit_apart(shorter: str, longer: str) -> bool:
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    key_rows = (
        create_literal_df(spark, zip(texts), "text string")
        .select("text", one_edit_keys(F.col("text"), 2))
        .collect()
    )
    keys = {text: set(edit_keys or ()) for text, edit_keys in key_rows}
    for shorter, longer in combinations(texts, 2):
        assert bool(keys[shorter] & keys[longer]) == (
            len(shorter) >= 2 and is_one_edit_apart(shorter, longer)
        )


def test_single_edit_is_detected_anywhere_in_long_string(spark):
    text = "".join(random.Random(3).choices("abcé", k=50_000))
    texts = [
        text,
        text[:30_000] + text[30_001:],
        text[:-1] + "z",
        "y" + text[1:-1] + "y",
    ]
    df = create_literal_df(spark, enumerate(texts), "id int, text string").repartition(
        len(texts)
    )
    clustered_df = cluster_by_shared_keys(
        df.select("id", one_edit_keys(F.col("text"), 6).alias("keys")), "id", "keys"
    )
    assert_rows(
        clustered_df.groupBy("cluster").agg(F.min("id"), F.count("*")).drop("cluster"),
        [(0, 3), (3, 1)],
    )


def test_recurring_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(baskets, "_TILE_ITEMS", 4)
    rng = random.Random(4)
    orders = [
        sorted(rng.sample(range(60), size))
        for size in (55, 30, 30, 12, *[3] * 40, *[1] * 5)
    ]
    pair_counts = Counter(pair for order in orders for pair in combinations(order, 2))
    item_counts = Counter(item for order in orders for item in order)
    lines = [
        (order_id, item) for order_id, order in enumerate(orders) for item in order
    ] * 2 + [(None, 1), (1, None)]
    assert_rows(
        baskets.recurring_pairs(
            create_literal_df(spark, lines, "basket int, item int"), "basket", "item"
        ),
        [
            (
                a,
                b,
                n,
                item_counts[a],
                item_counts[b],
                n * len(orders) / (item_counts[a] * item_counts[b]),
            )
            for (a, b), n in pair_counts.items()
            if n > 1
        ],
    )


def test_recurring_pairs_avoids_pair_explosion_on_huge_basket(spark):
    huge_basket_df = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    two_item_baskets_df = spark.range(100_000).selectExpr(
        "id DIV 2 AS basket", "id AS item"
    )
    assert (
        baskets.recurring_pairs(
            huge_basket_df.union(two_item_baskets_df), "basket", "item"
        ).count()
        == 50_000
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3)])
def test_near_duplicates_match_brute_force(spark, threshold):
    rng, names = random.Random(6), [None, "", "--"]
    for size in [*range(1, 22), 60, 200] * 3:
        original = rng.sample(range(40 if size < 15 else 2_000), size)
        for _ in range(3):
            variant = rng.sample(original, size - rng.randint(0, size // 4))
            variant += rng.sample(range(40), rng.randint(0, 2))
            names.append(" ".join(f"w{word}" for word in variant))
    names += [names[20].upper()] * 100
    rng.shuffle(names)
    expected_scores = defaultdict(dict)
    for (earlier_id, a), (later_id, b) in combinations(
        enumerate(map(word_set, names)), 2
    ):
        if a and Fraction(len(a & b), len(a | b)) >= threshold:
            expected_scores[later_id][earlier_id] = len(a & b) / len(a | b)

    actual = rows(
        find_near_duplicates(
            create_literal_df(spark, enumerate(names), "id long, name string"),
            "name",
            threshold,
        )
    )
    assert [later_id for later_id, _, _ in actual] == sorted(expected_scores)
    assert all(
        expected_scores[later_id][earlier_id] == score
        for later_id, earlier_id, score in actual
    )


@pytest.mark.parametrize(("shared", "own"), [(63, 8), (23, 3)])
def test_near_duplicates_are_detected_despite_shared_boilerplate(
    spark, monkeypatch, shared, own
):
    # Every pair of these synthetic names is just below the similarity threshold, except a relisting and its original.
    monkeypatch.setattr("tableprep.operators.similarity._TILE_HOLDERS", 1)
    boilerplate = [f"b{word}" for word in range(shared)]
    originals = [[f"p{i}w{word}" for word in range(own)] for i in range(200)]
    relisted = [[words[0], *(f"re{word}" for word in words[1:])] for words in originals]
    names = enumerate(" ".join(boilerplate + words) for words in originals + relisted)
    result = find_near_duplicates(
        create_literal_df(spark, names, "id long, name string"), "name", Fraction(4, 5)
    )
    assert_rows(
        result,
        [(200 + i, i, (shared + 1) / (shared + 2 * own - 1)) for i in range(200)],
    )


def test_drop_copies_shuffles_only_rows_with_duplicate_keys(spark):
    df = spark.range(9_000).selectExpr(
        "nullif(if(id % 3 = 0, id % 2, id), 0) AS id", "id % 4 AS text"
    )
    deduplicated_df = drop_copies(df, "id")
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert rows(deduplicated_df) == rows(df.distinct())


def test_disagreement_lower_bounds_never_exceed_exact_counts(spark, odd_dir):
    df = load_tables(spark, odd_dir)["inventory_items"].drop("id")
    strengths = dependency_strengths(df, permutations(df.columns, 2)).collect()
    exact_counts = {
        (row.determinant, row.dependent): row.row_count - row.agreeing_rows
        for row in strengths
    }
    bounds = {
        (a, b): count
        for a, b, count in disagreement_lower_bounds(
            df, df.columns, df.columns
        ).collect()
    }
    assert all(bounds[pair] <= count for pair, count in exact_counts.items())
    assert sum(bounds.values()) > sum(exact_counts.values()) / 2
