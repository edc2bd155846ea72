"""Iterative graph algorithms on edge list DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.operators.joins import join_lookup, force_shuffle_join
from tableprep.sources.scratch import materialize

# Reuse the hash seed for this many iterations. A hub that has taken the lowest hash in its neighbourhood then
# merges all its neighbours in the next iteration, whereas a new seed would merge only half of them.
_STEPS_PER_HASH = 4

_STEPS_PER_PLAN = 4


def cluster_by_shared_keys(
    df: DataFrame, id_column: str, keys_column: str
) -> DataFrame:
    """Add a ``cluster`` id grouping rows linked directly or transitively by a shared element of ``keys_column``.

    ``id_column`` identifies a row, and each cluster takes the id of an arbitrary member. Rows sharing a key are
    linked to the smallest id with that key, so a key on n rows produces n edges rather than n squared.
    """
    # Use explode_outer: Spark infers a filter from explode, which would recompute the keys earlier in the plan.
    node_keys_df = df.select(
        F.col(id_column).alias("a"), F.explode_outer(keys_column).alias("key")
    )
    hubs_df = (
        node_keys_df.groupBy("key")
        .agg(F.min("a").alias("b"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    components_df = connected_components(
        join_lookup(force_shuffle_join(node_keys_df), hubs_df, ["key"], "inner").select(
            "a", "b"
        )
    )
    labelled_df = df.drop(keys_column).join(
        components_df.toDF(id_column, "cluster"), id_column, "left"
    )
    return materialize(
        labelled_df.withColumn("cluster", F.coalesce("cluster", id_column))
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a representative of its ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration merges every node into its
    lowest-hash neighbour, so the graph shrinks by a constant factor and a chain of n nodes takes about log n
    iterations. Fully contracted components are dropped, which keeps the total work linear.
    """
    mappings = []
    while not (edges_df := materialize(_simplify_edges(edges_df))).isEmpty():
        seed = F.lit(len(mappings) // _STEPS_PER_HASH)
        min_endpoint = F.least(
            *(
                F.struct(F.xxhash64(seed, endpoint), F.col(endpoint).alias("node"))
                for endpoint in "ab"
            )
        )
        endpoints_df = edges_df.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("lower")
        )
        mapping_df = endpoints_df.groupBy("node").agg(
            F.min("lower")["node"].alias("component")
        )
        mappings.append(mapping_df)
        for endpoint in "ab":
            edges_df = (
                join_lookup(edges_df, mapping_df, {"node": endpoint})
                .withColumn(endpoint, F.col("component"))
                .drop("component")
            )
    if not mappings:
        return edges_df.toDF("node", "component")
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        relabelled_df = join_lookup(
            mapping_df,
            labels_df.toDF("merged_into", "final"),
            {"merged_into": "component"},
        )
        labels_df = relabelled_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels_df


def compute_hitting_probability(transitions_df: DataFrame, max_steps: int) -> DataFrame:
    """Compute each state's probability (``chance``) of reaching the goal within ``max_steps`` of a random walk.

    ``transitions_df`` has the ``count`` of observed transitions per ``state`` and ``outcome``: "goal", "end", or
    "move" to ``next_state``. Null is treated as a regular state. Also returns each state's number of ``visits``.
    """
    transitions_df = materialize(transitions_df)
    goal_probability = F.when(F.col("outcome") == "goal", 1.0).when(
        F.col("outcome") == "move", F.col("ahead")
    )
    visits = F.sum("count")
    hitting_probability = (
        F.coalesce(F.sum(F.col("count") * goal_probability), F.lit(0.0)) / visits
    )

    def aggregate_by_state(df: DataFrame) -> DataFrame:
        return df.groupBy("state").agg(
            visits.alias("visits"), hitting_probability.alias("chance")
        )

    probabilities_df = aggregate_by_state(
        transitions_df.withColumn("ahead", F.lit(0.0))
    )
    for step in range(1, max_steps):
        next_state_df = probabilities_df.select(
            F.col("state").alias("next_state"), F.col("chance").alias("ahead")
        )
        if step % _STEPS_PER_PLAN == 0:
            next_state_df = materialize(next_state_df)
        probabilities_df = aggregate_by_state(
            join_lookup(transitions_df, next_state_df, ["next_state"], match_nulls=True)
        )
    return probabilities_df


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    return (
        edges_df.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
