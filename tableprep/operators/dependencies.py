"""Discovery of functional dependencies between columns and inclusion dependencies between tables."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tableprep.functions.numbers import total
from tableprep.operators.bitmaps import build_bitmap, with_bitmap_flag
from tableprep.operators.frames import union_all
from tableprep.session import run_concurrently
from tableprep.sources.scratch import materialize
from tableprep.sources.tables import Tables, create_literal_df

_DIGEST_BYTES = 32
_VOTING_BITS = 2

# Replaces values that occur in only one row. It cannot collide with a real value, as values this long are hashed.
_SINGLETON_SENTINEL = f"X'{bytes(_DIGEST_BYTES + 1).hex()}'"

# Looking up every value of a column is only worthwhile when the fraction of singleton rows exceeds this ratio.
_MIN_SINGLETON_RATIO = 0.1

# Approximate limit on value pairs per task, so that they can be aggregated in memory.
_PAIRS_PER_TASK = 2_000_000


class _ColumnStats(NamedTuple):
    """Statistics for a column's non-null values. Each of the table's ``entries`` represents one or more rows."""

    entries: int = 0
    row_count: int = 0
    distinct_values: int = 0
    lone_values: int = 0
    heaviest: int = 0


def dependency_strengths(
    df: DataFrame,
    pairs: Iterable[tuple[str, str]],
    column_groups: Sequence[Collection[str]] = (),
    weight: str | None = None,
    repeating: bool = False,
) -> DataFrame:
    """Compute the functional dependency strength of each (``determinant``, ``dependent``) column pair.

    ``row_count`` counts rows with a non-null determinant, ``agreeing_rows`` counts those with the most frequent
    dependent value for their determinant, and ``strength`` is ``agreeing_rows / row_count``. A null dependent is
    treated as a distinct value. Rows are weighted by the ``weight`` column, if given.

    A value pair can only repeat if both values do, so determinant values are counted first and singletons are
    pruned before pairing. Both directions of a pair share the same counts, and long strings are shuffled as
    SHA-256 digests.

    Two hints affect performance but not the result. ``column_groups`` lists sets of columns that mostly repeat
    together, such as those denormalized from one parent table; each group is deduplicated first. ``repeating``
    indicates that singletons are rare, so pairs are counted directly without pruning.
    """
    pairs_by_group = defaultdict(list)
    for a, b in dict.fromkeys(pairs):
        group_id = next(
            (i for i, group in enumerate(column_groups) if a in group and b in group),
            None,
        )
        pairs_by_group[group_id].append((a, b))
    jobs = {
        str(group_id): partial(
            _compute_strength_counts,
            df,
            group_pairs,
            weight,
            group_id is not None,
            repeating,
        )
        for group_id, group_pairs in pairs_by_group.items()
    }
    report_df = union_all(run_concurrently(df.sparkSession, jobs).values())
    return report_df.withColumn("strength", F.try_divide("agreeing_rows", "row_count"))


def disagreement_lower_bounds(
    df: DataFrame, determinants: Sequence[str], dependents: Sequence[str]
) -> DataFrame:
    """Compute a lower bound on ``disagreeing_rows`` for each ``determinant`` and ``dependent``.

    Equal dependent values have equal hash bits, so for each determinant value, the minority count of any hash bit
    is a lower bound on its violations. This prunes most pairs while shuffling one row per determinant, compared
    with one row per pair for an exact count.
    """
    bit_columns = {
        name: [f"bit_{i}_{bit}" for bit in range(_VOTING_BITS)]
        for i, name in enumerate(dependents)
    }
    hashes_sql = ", ".join(
        f"nvl2(`{name}`, xxhash64(`{name}`), NULL)" for name in determinants
    )
    hash_bits_df = df.selectExpr(
        f"array({hashes_sql}) AS hashes",
        *(
            f"getbit(xxhash64(`{name}`), {bit}) AS {alias}"
            for name in bit_columns
            for bit, alias in enumerate(bit_columns[name])
        ),
    )
    bit_counts_df = (
        hash_bits_df.select("*", F.posexplode("hashes").alias("position", "value"))
        .filter("value IS NOT NULL")
        .groupBy("position", "value")
        .agg(
            F.count("*").alias("size"),
            *(F.expr(f"sum({alias}) AS {alias}") for alias in hash_bits_df.columns[1:]),
        )
    )
    minority_exprs = {
        name: ", ".join(
            f"least({alias}, size - {alias})" for alias in bit_columns[name]
        )
        for name in bit_columns
    }
    bounds = F.array(
        *(F.expr(f"sum(greatest({exprs}))") for exprs in minority_exprs.values())
    )
    return (
        bit_counts_df.groupBy("position")
        .agg(bounds.alias("bounds"))
        .select(
            F.lit(list(determinants))[F.col("position")].alias("determinant"),
            F.explode(F.map_from_arrays(F.lit(list(bit_columns)), "bounds")).alias(
                "dependent", "disagreeing_rows"
            ),
        )
    )


def _compute_strength_counts(
    df: DataFrame,
    named_pairs: Sequence[tuple[str, str]],
    weight: str | None,
    reduce_first: bool,
    repeating: bool,
) -> DataFrame:
    """Compute the counts for ``dependency_strengths`` from entries: input rows, or distinct rows with a ``weight``.

    A determinant value's highest-weight entry is a baseline, since its rows agree in every column. A dependent
    value can only exceed that weight by co-occurring with it in multiple entries, so only those pairs are compared.
    """
    columns = sorted({column for pair in named_pairs for column in pair})
    pairs = [(columns.index(a), columns.index(b)) for a, b in named_pairs]
    value_columns = [
        _compact_value(column).alias(f"v{i}") for i, column in enumerate(columns)
    ]
    entries_df = df.select(
        *value_columns,
        (F.col(weight) if weight else F.lit(1)).cast("long").alias("weight"),
    )
    if reduce_first:
        entries_df = materialize(
            entries_df.groupBy(*entries_df.columns[:-1]).agg(
                F.sum("weight").alias("weight")
            )
        )
    if repeating:
        return _count_all_pairs(entries_df, pairs, named_pairs)
    column_stats, repeated_df = _count_values(entries_df, {a for a, _ in pairs})
    pair_weights_df = _repeated_pairs(
        _mask_singleton_values(entries_df, column_stats, repeated_df),
        pairs,
        column_stats,
    )
    dependents = sorted({b for _, b in pairs})
    gains_sql = ", ".join(
        f"{b}, sum(greatest(top_{b} - heaviest, 0))" for b in dependents
    )
    gains_df = (
        pair_weights_df.unionByName(repeated_df, allowMissingColumns=True)
        .groupBy("column_no", "value")
        .agg(
            F.max("heaviest").alias("heaviest"),
            *(
                F.expr(f"max(if(other_no = {b}, weight, 0)) AS top_{b}")
                for b in dependents
            ),
        )
        .groupBy("column_no")
        .agg(F.expr(f"map({gains_sql}) AS gains"))
        .selectExpr("column_no", "explode(gains) AS (other_no, gain)")
    )
    pairs_df = create_literal_df(
        df.sparkSession,
        [(a, b, columns[a], columns[b], *column_stats[a]) for a, b in pairs],
        "column_no int, other_no int, determinant string, dependent string, "
        + ", ".join(f"{name} long" for name in _ColumnStats._fields),
    )
    # Safe to broadcast: there is one row per column pair, regardless of table size.
    report_df = pairs_df.join(
        F.broadcast(gains_df), ["column_no", "other_no"], "left"
    ).fillna(0)
    count_exprs = [
        "row_count",
        "distinct_values AS determinant_values",
        "heaviest + gain AS agreeing_rows",
    ]
    return report_df.selectExpr("determinant", "dependent", *count_exprs)


def _count_all_pairs(
    entries_df: DataFrame,
    pairs: Sequence[tuple[int, int]],
    named_pairs: Sequence[tuple[str, str]],
) -> DataFrame:
    """Compute the ``_compute_strength_counts`` result in one query, shuffling a row per entry and column pair."""
    stack_args = ", ".join(f"{i}, v{a}, v{b}" for i, (a, b) in enumerate(pairs))
    value_counts_df = (
        entries_df.selectExpr(
            "weight", f"stack({len(pairs)}, {stack_args}) AS (pair_no, a, b)"
        )
        .filter("a IS NOT NULL")
        .groupBy("pair_no", "a", "b")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pair_no", "a")
        .agg(F.sum("weight").alias("weight"), F.max("weight").alias("top"))
    )
    pairs_df = create_literal_df(
        entries_df.sparkSession, [(i,) for i in range(len(pairs))], "pair_no int"
    )
    determinant, dependent = (
        F.lit(list(names))[F.col("pair_no")] for names in zip(*named_pairs)
    )
    return (
        value_counts_df.unionByName(pairs_df, allowMissingColumns=True)
        .groupBy(determinant.alias("determinant"), dependent.alias("dependent"))
        .agg(
            total("weight").alias("row_count"),
            F.count("a").alias("determinant_values"),
            total("top").alias("agreeing_rows"),
        )
    )


def _count_values(
    entries_df: DataFrame, column_indices: Collection[int]
) -> tuple[Mapping[int, _ColumnStats], DataFrame]:
    """Return per-column statistics, and each ``value`` found in multiple entries with its max weight (``heaviest``)."""
    stack_args = ", ".join(f"{i}, v{i}" for i in sorted(column_indices))
    value_counts_df = (
        entries_df.selectExpr(
            "weight",
            f"stack({len(column_indices)}, {stack_args}) AS (column_no, value)",
        )
        .groupBy("column_no", "value")
        .agg(
            F.count("*").alias("entries"),
            F.sum("weight").alias("row_count"),
            F.max("weight").alias("heaviest"),
        )
    )
    # For singleton values, materialize only the totals.
    summary_df = materialize(
        value_counts_df.groupBy(
            "column_no", F.expr("if(entries > 1, value, NULL) AS repeated")
        ).agg(
            F.expr("sum(entries) AS entries"),
            F.expr("sum(nvl2(value, row_count, 0)) AS row_count"),
            F.expr("count(value) AS distinct_values"),
            F.expr("count_if(value IS NOT NULL AND entries = 1) AS lone_values"),
            F.expr("sum(nvl2(value, heaviest, 0)) AS heaviest"),
        )
    )
    totals = summary_df.groupBy("column_no").sum(*_ColumnStats._fields).collect()
    column_stats = defaultdict(
        _ColumnStats, {column_no: _ColumnStats(*sums) for column_no, *sums in totals}
    )
    return column_stats, summary_df.filter("repeated IS NOT NULL").selectExpr(
        "column_no", "repeated AS value", "heaviest"
    )


def _mask_singleton_values(
    entries_df: DataFrame,
    column_stats: Mapping[int, _ColumnStats],
    repeated_df: DataFrame,
) -> DataFrame:
    """Replace most values found in only one entry with ``_SINGLETON_SENTINEL``. Repeated values are never masked."""
    columns_to_mask = [
        i
        for i, stats in column_stats.items()
        if stats.lone_values > _MIN_SINGLETON_RATIO * stats.entries
    ]
    bitmap = build_bitmap(
        repeated_df.filter(F.col("column_no").isin(columns_to_mask)),
        F.xxhash64("column_no", "value"),
    )
    for column_no in sorted(columns_to_mask):
        name = f"v{column_no}"
        flagged_df = with_bitmap_flag(
            entries_df, F.xxhash64(F.lit(column_no), name), bitmap, "repeats"
        )
        entries_df = flagged_df.withColumn(
            name,
            F.expr(f"if(repeats OR {name} IS NULL, {name}, {_SINGLETON_SENTINEL})"),
        ).drop("repeats")
    return entries_df


def _repeated_pairs(
    entries_df: DataFrame,
    pairs: Sequence[tuple[int, int]],
    column_stats: Mapping[int, _ColumnStats],
) -> DataFrame:
    """Return the total ``weight`` of each value pair found in multiple entries, keyed by determinant ``value``."""
    unordered_pairs = sorted({(min(pair), max(pair)) for pair in pairs})
    column_indices = sorted(
        {i for pair in pairs for i in pair},
        key=lambda i: column_stats[i].distinct_values,
    )
    parallelism = entries_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism,
        max(stats.entries for stats in column_stats.values())
        * len(unordered_pairs)
        // _PAIRS_PER_TASK,
    )
    singleton_checks = ", ".join(
        f"v{a} <=> {_SINGLETON_SENTINEL} OR v{b} <=> {_SINGLETON_SENTINEL}"
        for a, b in unordered_pairs
    )
    pair_structs = ", ".join(
        f"named_struct('a_no', {a}, 'b_no', {b}, 'a', v{a}, 'b', v{b})"
        for a, b in unordered_pairs
    )
    requested_pair_ids = [a * len(column_indices) + b for a, b in pairs]
    return (
        entries_df.filter(f"array_contains(array({singleton_checks}), false)")
        .withColumn("split", F.spark_partition_id())
        # Range partitioning co-locates similar entries for partial aggregation while still splitting skewed values.
        .repartitionByRange(num_partitions, *(f"v{i}" for i in column_indices), "split")
        .selectExpr("weight", f"inline(array({pair_structs}))")
        .filter(
            f"NOT (a <=> {_SINGLETON_SENTINEL} OR b <=> {_SINGLETON_SENTINEL}) AND coalesce(a, b) IS NOT NULL"
        )
        .groupBy("a_no", "b_no", "a", "b")
        .agg(F.count("*").alias("entries"), F.sum("weight").alias("weight"))
        .filter("entries > 1")
        .selectExpr(
            "weight",
            "stack(2, a_no, b_no, a, b_no, a_no, b) AS (column_no, other_no, value)",
        )
        .filter(
            F.isnotnull("value")
            & (F.col("column_no") * len(column_indices) + F.col("other_no")).isin(
                requested_pair_ids
            )
        )
    )


def _compact_value(column: str) -> Column:
    bytes_sql = f"binary(string(`{column}`))"
    return F.expr(
        f"if(length({bytes_sql}) < {_DIGEST_BYTES}, {bytes_sql}, unhex(sha2({bytes_sql}, 256)))"
    )


def key_inclusions(tables: Tables, key: str = "id", suffix: str = "_id") -> DataFrame:
    """Measure the inclusion of each integer column ending in ``suffix`` in every other table's ``key``.

    ``inclusion`` is the fraction of the column's distinct values found in the parent table, and ``coverage`` is the
    fraction of parent keys referenced. A single shuffle records the set of columns containing each value. Metrics
    for all column pairs are derived from the counts of those sets, avoiding a join per pair.
    """
    child_columns = [
        (name, field.name)
        for name, df in tables.items()
        for field in df.schema
        if field.name.endswith(suffix) and isinstance(field.dataType, IntegralType)
    ]
    columns = [(name, key) for name in tables] + child_columns
    column_sets_df = _count_column_sets(tables, columns)
    pairs_df = create_literal_df(
        column_sets_df.sparkSession,
        [
            (
                table,
                column,
                parent,
                columns.index((table, column)),
                columns.index((parent, key)),
            )
            for table, column in child_columns
            for parent in tables
            if parent != table
        ],
        "child_table string, child_column string, parent_table string, child int, parent int",
    )

    def count_values_in(*sides: str) -> Column:
        condition = " AND ".join(
            f"getbit(columns[int({side} DIV 64)], {side} % 64) = 1" for side in sides
        )
        return total(F.when(F.expr(condition), F.col("count")))

    pair_counts_df = column_sets_df.withColumn(
        "pairs", pairs_df.agg(F.collect_list(F.struct("*"))).scalar()
    )
    pair_counts_df = pair_counts_df.select(
        "columns", "count", F.inline("pairs")
    ).unionByName(pairs_df, allowMissingColumns=True)
    return pair_counts_df.groupBy("child_table", "child_column", "parent_table").agg(
        count_values_in("child").alias("child_values"),
        count_values_in("child", "parent").alias("found_values"),
        F.try_divide(
            count_values_in("child", "parent"), count_values_in("child")
        ).alias("inclusion"),
        F.try_divide(
            count_values_in("child", "parent"), count_values_in("parent")
        ).alias("coverage"),
    )


def _count_column_sets(tables: Tables, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Count distinct values by the exact set of ``columns`` containing them, encoded as a bitmask of 64-bit words."""
    values_df = union_all(
        tables[table].selectExpr(
            f"{column_no} AS column_no", f"bigint(`{column}`) AS value"
        )
        for column_no, (table, column) in enumerate(columns)
    )
    bitmask_words = [
        F.expr(
            f"bit_or(if(column_no DIV 64 = {word}, shiftleft(1L, column_no % 64), 0))"
        )
        for word in range(len(columns) // 64 + 1)
    ]
    return (
        values_df.dropna()
        .groupBy("value")
        .agg(F.array(*bitmask_words).alias("columns"))
        .groupBy("columns")
        .count()
    )
