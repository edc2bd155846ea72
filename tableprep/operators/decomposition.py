"""Lossless decomposition of a wide table using functional dependencies inferred from its data."""

from collections.abc import Container, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tableprep.operators.bitmaps import build_bitmap, filter_by_bitmap, with_bitmap_flag
from tableprep.operators.dependencies import (
    dependency_strengths,
    disagreement_lower_bounds,
)
from tableprep.operators.duplicates import most_common
from tableprep.operators.joins import join_lookup
from tableprep.sources.scratch import materialize

# A column can be the key of a new table if it is mostly non-null and has enough duplicate values.
_MIN_NON_NULL_RATIO = 0.9
_MIN_DUPLICATE_RATIO = 0.25

# An approximate dependency must eliminate at least this fraction of the errors made by always predicting the mode.
_MIN_ERROR_REDUCTION = 0.9


class _Combinations(NamedTuple):
    """Distinct combinations of a determinant and its dependents, stored in ``counted`` with their count in ``_rows``.

    ``votes`` has the hash (``_value``) and row count (``_total``) of each determinant value with multiple combinations.
    """

    counted: DataFrame
    votes: DataFrame

    def disputed(self) -> DataFrame:
        return build_bitmap(self.votes, F.col("_value"))


class Split(NamedTuple):
    """Columns to extract into a table keyed by ``determinant``, each with its dependency strength.

    ``combinations`` holds the distinct rows used to compute the strengths.
    """

    determinant: str
    dependents: dict[str, float]
    combinations: _Combinations | None = None


def find_splits(df: DataFrame, profile: Sequence[Row]) -> list[Split]:
    """Use the column profile to find splits that extract columns approximately dependent on a non-key column.

    Determinants ending in ``_id`` take priority, then those with the most dependents. Evaluation can only remove
    dependents, so candidates are evaluated lazily: the top-ranked one is evaluated against the remaining columns
    and selected if it still ranks first. The result is the same as evaluating every candidate.
    """
    remaining = {
        row.column_name: row
        for row in profile
        if _has_enough_duplicates(row.distinct_count, row.row_count)
    }
    splits = []
    for is_id in (True, False):
        determinants = [
            name
            for name, row in remaining.items()
            if name.endswith("_id") == is_id and _is_candidate_determinant(row)
        ]
        candidates = _find_candidate_splits(df, determinants, remaining)
        while candidates := _restrict_splits(candidates, remaining):
            best = max(candidates, key=lambda split: len(split.dependents))
            if best.combinations is None:
                candidates = [
                    _evaluate_split(df, split, remaining) if split is best else split
                    for split in candidates
                ]
                continue
            splits.append(best)
            for name in (best.determinant, *best.dependents):
                del remaining[name]
    return splits


def split_table(df: DataFrame, key: str, split: Split) -> tuple[DataFrame, DataFrame]:
    """Return the results of ``extract_table`` and ``split_exceptions`` without shuffling rows known to match.

    A determinant value with a single combination of dependents needs no conflict resolution, and rows in a strict
    majority combination cannot be exceptions. Only the remaining rows, flagged using bitmaps, are compared.
    """
    columns = [split.determinant, *split.dependents]
    combinations = split.combinations or _count_combinations(df, split)
    counts_df = combinations.counted.select(*columns, "_rows")
    conflict_bitmap = combinations.disputed()
    value_hash = F.xxhash64(split.determinant)
    combination_hash = F.xxhash64(*columns)
    resolved_df = extract_table(
        filter_by_bitmap(counts_df, value_hash, conflict_bitmap), split, "_rows"
    )
    extracted_df = materialize(
        filter_by_bitmap(counts_df, value_hash, conflict_bitmap, "anti")
        .drop("_rows")
        .unionByName(resolved_df)
    )

    hashes_df = counts_df.select(
        value_hash.alias("_value"), combination_hash.alias("_combination"), "_rows"
    )
    conflicts_df = join_lookup(
        filter_by_bitmap(hashes_df, F.col("_value"), conflict_bitmap),
        combinations.votes,
        ["_value"],
        "inner",
    )
    minority_bitmap = build_bitmap(
        conflicts_df.filter("2 * _rows <= _total"), F.col("_combination")
    )
    flagged_df = with_bitmap_flag(
        with_bitmap_flag(df, value_hash, conflict_bitmap, "_disputed"),
        combination_hash,
        minority_bitmap,
        "_minority",
    )
    candidates_df = flagged_df.filter(
        (F.col("_disputed") & F.col("_minority")) | F.isnull(split.determinant)
    )
    return extracted_df, split_exceptions(
        candidates_df,
        key,
        split,
        filter_by_bitmap(extracted_df, value_hash, conflict_bitmap),
    )


def extract_table(df: DataFrame, split: Split, weight: str | None = None) -> DataFrame:
    """Return one row per non-null determinant value, with its most frequent combination of dependents.

    Rows are weighted by the ``weight`` column, if given.
    """
    values_df = df.filter(F.col(split.determinant).isNotNull()).withColumn(
        "_values", F.struct(*split.dependents)
    )
    return most_common(values_df, [split.determinant], "_values", weight).select(
        split.determinant, "_values.*"
    )


def split_exceptions(
    df: DataFrame, key: str, split: Split, extracted_df: DataFrame
) -> DataFrame:
    """Return the ``key`` and dependents of rows that a left join to the extracted table would not reconstruct."""
    aliases = {name: f"_restored_{name}" for name in split.dependents}
    joined_df = join_lookup(
        df, extracted_df.withColumnsRenamed(aliases), [split.determinant]
    )
    match_condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    return joined_df.filter(f"NOT ({match_condition})").select(key, *split.dependents)


def _has_enough_duplicates(distinct_count: int, row_count: int) -> bool:
    return 1 < distinct_count <= (1 - _MIN_DUPLICATE_RATIO) * row_count


def _is_candidate_determinant(column: Row) -> bool:
    non_null_count = column.row_count - column.null_count
    return (
        non_null_count >= _MIN_NON_NULL_RATIO * column.row_count
        and _has_enough_duplicates(column.distinct_count, non_null_count)
    )


def _max_disagreeing_rows(determinant: Row, dependent: Row) -> float:
    """Return the maximum number of rows allowed to violate an approximate dependency.

    Singleton determinant values and near-constant dependents satisfy a dependency trivially. The threshold
    therefore counts only duplicates and scales with the baseline error of predicting the dependent's mode.
    """
    duplicate_count = (
        determinant.row_count - determinant.null_count - determinant.distinct_count
    )
    baseline_error = (
        1 - max(dependent.top_count, dependent.null_count) / dependent.row_count
    )
    return (1 - _MIN_ERROR_REDUCTION) * baseline_error * duplicate_count


def _find_candidate_splits(
    df: DataFrame, determinants: Sequence[str], profile: Mapping[str, Row]
) -> list[Split]:
    """Find each determinant's possible dependents among the profiled columns. Strengths are 1.0 until evaluated."""
    thresholds = {
        (a, b): _max_disagreeing_rows(profile[a], profile[b])
        for a in determinants
        for b in profile
        if a != b
    }
    bounds = (
        disagreement_lower_bounds(df, determinants, list(profile)).collect()
        if thresholds
        else []
    )
    candidate_pairs = [
        (a, b)
        for a, b, lower_bound in bounds
        if a != b and lower_bound <= thresholds[a, b]
    ]
    return [
        Split(name, {b: 1.0 for a, b in candidate_pairs if a == name})
        for name in determinants
    ]


def _evaluate_split(df: DataFrame, split: Split, profile: Mapping[str, Row]) -> Split:
    """Compute a candidate split's dependency strengths and keep the dependents within the violation threshold."""
    determinant = profile[split.determinant]
    non_null_count = determinant.row_count - determinant.null_count
    combinations = _count_combinations(df, split)
    # Determinant values with a single combination cannot violate any dependency.
    conflicts_df = filter_by_bitmap(
        combinations.counted, F.xxhash64(split.determinant), combinations.disputed()
    )
    pairs = [(split.determinant, name) for name in split.dependents]
    strengths_df = dependency_strengths(
        conflicts_df, pairs, weight="_rows", repeating=True
    )
    violation_counts = {
        row.dependent: row.row_count - row.agreeing_rows
        for row in strengths_df.collect()
    }
    dependents = {
        name: (non_null_count - violation_count) / non_null_count
        for name, violation_count in sorted(violation_counts.items())
        if violation_count <= _max_disagreeing_rows(determinant, profile[name])
    }
    return Split(split.determinant, dependents, combinations)


def _count_combinations(df: DataFrame, split: Split) -> _Combinations:
    non_null_df = df.filter(F.isnotnull(split.determinant))
    counts_df = materialize(
        non_null_df.groupBy(split.determinant, *split.dependents).agg(
            F.count("*").alias("_rows")
        )
    )
    by_determinant = counts_df.groupBy(F.xxhash64(split.determinant).alias("_value"))
    totals_df = by_determinant.agg(
        F.sum("_rows").alias("_total"), F.count("*").alias("_candidates")
    )
    return _Combinations(counts_df, materialize(totals_df.filter("_candidates > 1")))


def _restrict_splits(splits: Sequence[Split], columns: Container[str]) -> list[Split]:
    """Restrict splits to the given columns, dropping any left without a determinant or dependents."""
    restricted_splits = [
        Split(
            determinant,
            {
                name: strength
                for name, strength in dependents.items()
                if name in columns
            },
            combinations,
        )
        for determinant, dependents, combinations in splits
        if determinant in columns
    ]
    return [split for split in restricted_splits if split.dependents]
