"""Value-level cleaning and imputation. Each repair preserves all input rows and updates only the affected values."""

from collections.abc import Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from tableprep.functions.numbers import divide_half_up
from tableprep.functions.text import SentinelMode, is_sentinel, words
from tableprep.functions.times import parse_time
from tableprep.operators.frames import any_null, require_columns
from tableprep.operators.joins import (
    JoinKeys,
    join_lookup,
    join_lookup_where,
    force_shuffle_join,
)
from tableprep.sources.scratch import materialize

RatioBasis = Literal["all", "paired"]

# Maximum n-gram length used as a join key. This bounds the work per word; longer values can still match.
_JOINED_WORDS = 8


def impute_by_ratio(
    df: DataFrame, target: str, source: str, basis: RatioBasis = "all"
) -> DataFrame:
    """Impute nulls in ``target`` as ``source`` times the table-wide ratio sum(target) / sum(source).

    With basis ``all``, rows with a null target still count toward the source total, which biases the result low;
    ``paired`` uses only rows that have both. The result is rounded half up to the target's type, and is exact if
    both columns are decimals. The value stays null if its source is null, or if either total is zero or null.
    """
    data_type = df.schema[target].dataType
    if isinstance(data_type, DecimalType) and isinstance(
        df.schema[source].dataType, DecimalType
    ):
        totals = _ratio_totals(df, target, source, basis).select(F.struct("*")).scalar()
        exact_estimate = divide_half_up(
            F.col(source) * F.col("_totals.target"), F.col("_totals.source"), data_type
        )
        return (
            df.withColumn("_totals", totals)
            .withColumn(target, F.coalesce(target, exact_estimate))
            .drop("_totals")
        )
    estimate = ratio_estimate(df, target, source, basis)
    rounded = F.round(estimate) if isinstance(data_type, IntegralType) else estimate
    return df.withColumn(target, F.coalesce(target, rounded.try_cast(data_type)))


def ratio_estimate(
    df: DataFrame, target: str, source: str, basis: RatioBasis = "all"
) -> Column:
    """Return the ``impute_by_ratio`` estimate for each row of ``df`` as an unrounded double."""
    ratio = F.try_divide(F.col("target").cast("double"), F.col("source").cast("double"))
    return (
        F.col(source).cast("double")
        * _ratio_totals(df, target, source, basis).select(ratio).scalar()
    )


def _ratio_totals(
    df: DataFrame, target: str, source: str, basis: RatioBasis
) -> DataFrame:
    basis_df = {"all": df, "paired": df.dropna(subset=[target, source])}[basis]
    return basis_df.agg(
        F.nullif(F.sum(target), F.lit(0)).alias("target"), F.sum(source).alias("source")
    )


def fill_constant(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Fill nulls in each listed column with the given constant."""
    require_columns(df, values)
    return df.fillna(dict(values))


def fill_from_parent(
    child: DataFrame, parent: DataFrame, on: JoinKeys, columns: Mapping[str, str]
) -> DataFrame:
    """Fill nulls from the single matching row of ``parent``; ``columns`` maps child to parent columns."""
    aliases = {target: f"_offered_{target}" for target in columns}
    fill_values = parent.select(
        *on, *(F.col(columns[target]).alias(name) for target, name in aliases.items())
    )
    filled = {target: F.coalesce(target, name) for target, name in aliases.items()}
    return (
        join_lookup_where(child, any_null(columns), fill_values, on)
        .withColumns(filled)
        .drop(*aliases.values())
    )


def fill_from_overrides(
    df: DataFrame,
    target: str,
    overrides: DataFrame,
    on: JoinKeys,
    default: str | None = None,
) -> DataFrame:
    """Fill nulls in ``target`` from manual overrides (one row per key), falling back to ``default``."""
    filled = fill_from_parent(df, overrides, on, {target: target})
    return filled if default is None else fill_constant(filled, {target: default})


def fill_from_lookup(
    df: DataFrame,
    lookup: DataFrame,
    target: str,
    value: str,
    on: JoinKeys,
    mode: SentinelMode = "contains",
) -> DataFrame:
    """Replace sentinel values in ``target`` with the ``value`` from ``lookup`` for the row's join key.

    The lookup is first deduplicated to the smallest non-null value per key, so the join cannot fan out.
    Unmatched sentinels are left for ``replace_sentinel`` to handle.
    """
    replacements = lookup.groupBy(*on).agg(F.min(value).alias("_offered"))
    joined = join_lookup_where(df, is_sentinel(target, mode), replacements, on)
    return joined.withColumn(target, F.coalesce("_offered", target)).drop("_offered")


def replace_sentinel(
    df: DataFrame, column: str, replacement: str, mode: SentinelMode = "contains"
) -> DataFrame:
    """Replace the sentinel values in a column, leaving nulls unchanged."""
    return df.withColumn(
        column, F.when(is_sentinel(column, mode), replacement).otherwise(F.col(column))
    )


def find_sentinels(
    df: DataFrame, column: str, context: Sequence[str], mode: SentinelMode = "contains"
) -> DataFrame:
    """Return the ``row_count`` of each raw sentinel value, grouped by the ``context`` columns."""
    return (
        df.filter(is_sentinel(column, mode))
        .groupBy(column, *context)
        .agg(F.count("*").alias("row_count"))
    )


def infer_from_text(
    df: DataFrame, target: str, text: str, default: str, key: str = "id"
) -> DataFrame:
    """Infer each null ``target`` by searching the row's ``text`` for target values seen in other rows.

    A value matches if its words occur consecutively in the text. Matches are ranked by most characters, then highest
    frequency, then smallest value. Returns ``key``, ``target`` and whether it was ``inferred``.

    The vocabulary grows with the table, so a cross join would not scale. Instead, each text's short n-grams are
    equi-joined to the values that start with them, and each candidate is then checked for a full match.
    """
    vocabulary = (
        df.filter(F.col(target).isNotNull())
        .groupBy(target)
        .agg(F.count("*").alias("_uses"))
    )
    vocabulary = materialize(vocabulary.withColumn("_phrase", words(target))).filter(
        F.size("_phrase") > 0
    )
    vocabulary = vocabulary.withColumn("_run", F.slice("_phrase", 1, _JOINED_WORDS))
    ngram_lengths = vocabulary.agg(F.collect_set(F.size("_run"))).scalar()

    missing = materialize(
        df.filter(F.col(target).isNull()).select(key, words(text).alias("_words"))
    )
    last_start = F.size("_words") - F.col("_length") + 1
    ngrams = (
        missing.withColumn("_lengths", ngram_lengths)
        .withColumn("_length", F.explode_outer("_lengths"))
        .filter(last_start >= 1)
        .withColumn("_start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(key, F.slice("_words", "_start", "_length").alias("_run"))
    )
    candidates = (
        join_lookup(force_shuffle_join(ngrams), vocabulary, ["_run"], "inner")
        .drop("_run")
        .distinct()
    )

    def join_and_pad(words_col: str) -> Column:
        return F.concat(F.lit(" "), F.array_join(words_col, " "), F.lit(" "))

    rank = F.struct(-F.length(F.array_join("_phrase", "")), -F.col("_uses"), target)
    best_match = F.min(
        F.when(join_and_pad("_words").contains(join_and_pad("_phrase")), rank)
    )[target]
    return (
        missing.join(candidates, key, "left")
        .groupBy(key)
        .agg(
            F.coalesce(best_match, F.lit(default)).alias(target),
            best_match.isNotNull().alias("inferred"),
        )
    )


def parse_utc_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse exported string columns as timestamps. Invalid values become null; ``invalid_times`` lists them."""
    return df.withColumns({column: parse_time(column) for column in columns})


def invalid_times(df: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """Return ``key``, ``column_name`` and the raw ``value`` for each non-null timestamp that fails to parse."""
    unpivoted = df.unpivot(key, list(columns), "column_name", "value")
    return unpivoted.filter(F.col("value").isNotNull() & parse_time("value").isNull())
