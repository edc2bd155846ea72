"""A bounded-size bitmap of hashes (a single-hash Bloom filter) that can be broadcast regardless of the set's size.

A row whose bit is unset is definitely not in the set, so it can skip the shuffle for the subsequent exact check.
A fuller bitmap has more false positives and prunes fewer rows, but this never affects correctness.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A bitmap has at most 2 ** _CELL_BITS rows of 64 bits each.
_CELL_BITS = 21


def build_bitmap(df: DataFrame, hash_col: Column) -> DataFrame:
    """Build a bitmap from a column of 64-bit hashes. Only the low bits of each hash are used."""
    return df.groupBy(_cell(hash_col).alias("_cell")).agg(
        F.bit_or(_bit_mask(hash_col)).alias("_bits")
    )


def filter_by_bitmap(
    rows: DataFrame,
    hash_col: Column,
    bitmap: DataFrame,
    how: Literal["semi", "anti"] = "semi",
) -> DataFrame:
    """Return the rows whose hash may be in the set ("semi") or is definitely not in it ("anti")."""
    is_bit_set = (_cell(hash_col) == F.col("_cell")) & (
        _bit_mask(hash_col).bitwiseAND(F.col("_bits")) != 0
    )
    return rows.join(F.broadcast(bitmap), is_bit_set, how)


def with_bitmap_flag(
    rows: DataFrame, hash_col: Column, bitmap: DataFrame, name: str
) -> DataFrame:
    """Add the boolean column ``name``: true if the hash may be in the set, false if it definitely is not."""
    joined = rows.join(F.broadcast(bitmap), _cell(hash_col) == F.col("_cell"), "left")
    return joined.withColumn(
        name, _bit_mask(hash_col).bitwiseAND(F.zeroifnull("_bits")) != 0
    ).drop("_cell", "_bits")


def _cell(hash_col: Column) -> Column:
    return hash_col.bitwiseAND((1 << _CELL_BITS) - 1)


def _bit_mask(hash_col: Column) -> Column:
    position = F.shiftright(hash_col, _CELL_BITS).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)
