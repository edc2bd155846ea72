"""Pack documents into training sequences using best-fit decreasing bin packing with variable capacities.

A document is split only if it exceeds the maximum capacity. Pieces are processed from longest to shortest, and each
is assigned to the open sequence, of any capacity, where it leaves the least free space. If it fits in none, a new
sequence is opened at the capacity with the lowest cost per token, given the tokens left to pack. Finally, each sequence
is downsized to the cheapest capacity that fits its contents.

Only lengths are shuffled. Pieces are hash-partitioned into groups of bounded size, each packed by one task. Each group
is a representative sample of the lengths, so little packing efficiency is lost.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.documents import ROW_KEY, select_texts
from tableprep.llm.tokenizer import Tokenizer
from tableprep.operators.joins import join_lookup
from tableprep.sources.scratch import materialize

# Maps each allowed capacity, in tokens, to the cost of a sequence of that capacity.
Costs = Mapping[int, float]

_PLACEMENT_SCHEMA = """doc_id long, text_hash long, token_start long, n_tokens long,
    sequence_id long, sequence_offset long, sequence_tokens long, capacity long"""

# Duplicate rows share a hash, so to avoid skew they are counted and salted in batches (lots). A group fits this many.
_LOTS_PER_GROUP = 20


def training_costs(
    capacities: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 256,
    attention_parity: float = 65536,
) -> dict[int, float]:
    """Return each capacity's cost in token equivalents: fixed ``overhead``, padded length and attention.

    Attention cost is quadratic, and equals the linear cost at a sequence length of ``attention_parity``.
    """
    return {
        capacity: overhead + capacity + capacity**2 / attention_parity
        for capacity in capacities
    }


def pack_documents(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    costs: Costs | None = None,
    pieces_per_group: int = 20_000,
) -> DataFrame:
    """Assign every token of every row to exactly one sequence.

    Returns one row per piece, mapping ``n_tokens`` tokens starting at ``token_start`` to ``sequence_offset`` in
    ``sequence_id``, with that sequence's total ``sequence_tokens`` and ``capacity``. A null or empty text is a single
    end token, and duplicate rows are each packed. Length ties are broken by ID, so partitioning doesn't affect results.
    IDs may be null or duplicated. Long texts aren't truncated, other columns are ignored, and empty input gives no rows.
    """
    costs = training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("there must be a capacity, and each must be positive")
    max_capacity = max(costs)
    lengths_df = select_texts(docs_df).select(
        *ROW_KEY, tokenizer.count(F.col("text")).alias("n_tokens")
    )
    lengths_df = materialize(
        lengths_df.groupBy(*lengths_df.columns).agg(F.count("*").alias("copies"))
    )
    pieces_df = _split_into_chunks(
        lengths_df, "n_tokens", max_capacity, "token_start"
    ).select(*ROW_KEY, "token_start", "n_tokens", "copies")

    def pack_group(group_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            *((name, "ascending") for name in (*ROW_KEY, "token_start")),
        ]
        repeat_idx = np.repeat(np.arange(len(rows)), rows["copies"].to_numpy())
        rows = (
            rows.drop_columns(["group", "copies"]).take(repeat_idx).sort_by(sort_keys)
        )
        sequence_ids, offsets, lengths, capacities = map(
            np.array, pack_best_fit(rows["n_tokens"].to_pylist(), costs)
        )
        placement_columns = {
            "sequence_id": (group_key[0].as_py() << 32) + sequence_ids,
            "sequence_offset": offsets,
            "sequence_tokens": lengths[sequence_ids],
            "capacity": capacities[sequence_ids],
        }
        return pa.table(dict(zip(rows.column_names, rows.columns)) | placement_columns)

    num_groups = math.ceil(
        (pieces_df.agg(F.sum("copies")).first()[0] or 1) / pieces_per_group
    )
    salted_df = _split_into_chunks(
        pieces_df, "copies", math.ceil(pieces_per_group / _LOTS_PER_GROUP), "lot"
    )
    bucketed_df = salted_df.withColumn(
        "group", F.pmod(F.xxhash64(*ROW_KEY, "token_start", "lot"), F.lit(num_groups))
    ).drop("lot")
    return bucketed_df.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)


def build_sequences(
    docs_df: DataFrame, placements_df: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build each sequence's unpadded ``tokens``, ``doc_ids`` and document ``offsets`` from ``placements_df``."""
    encoded_df = select_texts(docs_df).select(
        *ROW_KEY, tokenizer.encode(F.col("text")).alias("tokens")
    )
    max_len = placements_df.agg(F.max("n_tokens")).first()[0] or 1
    starts = F.sequence(F.lit(0), F.size("tokens") - 1, F.lit(max_len))
    piece_structs = F.transform(
        starts,
        lambda start: F.struct(
            start.alias("token_start"),
            F.slice("tokens", start + 1, max_len).alias("piece"),
        ),
    )
    join_keys = [*ROW_KEY, "token_start"]
    pieces_df = encoded_df.select(*ROW_KEY, F.inline(piece_structs)).dropDuplicates(
        join_keys
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("sequence_offset", "doc_id", "piece"))
    ).alias("parts")
    sequences_df = (
        join_lookup(placements_df, pieces_df, join_keys, match_nulls=True)
        .groupBy("sequence_id", "capacity")
        .agg(sorted_parts)
    )
    return sequences_df.select(
        "sequence_id",
        "capacity",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.sequence_offset").alias("offsets"),
        F.flatten("parts.piece").alias("tokens"),
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Costs
) -> tuple[list[int], list[int], list[int], list[int]]:
    """Pack pieces in order, returning each piece's sequence ID and offset, and each sequence's length and capacity."""
    sequence_ids, offsets, lengths = [], [], []
    open_sequences: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_idx = bisect_left(open_sequences, (size, 0))
        if best_fit_idx < len(open_sequences):
            free_space, sequence_id = open_sequences.pop(best_fit_idx)
        else:
            free_space = _cheapest_capacity(costs, size, remaining_tokens)
            sequence_id = len(lengths)
            lengths.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(lengths[sequence_id])
        lengths[sequence_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_sequences, (free_space - size, sequence_id))
    return (
        sequence_ids,
        offsets,
        lengths,
        [_cheapest_capacity(costs, length, length) for length in lengths],
    )


def _split_into_chunks(
    df: DataFrame, size_col: str, max_size: int, offset_col: str
) -> DataFrame:
    """Split each row's ``size_col`` into rows of at most ``max_size``, with each chunk's offset in ``offset_col``."""
    offsets = F.explode(
        F.sequence(F.lit(0).cast("long"), F.col(size_col) - 1, F.lit(max_size))
    )
    return df.withColumn(offset_col, offsets).withColumn(
        size_col, F.least(F.col(size_col) - F.col(offset_col), F.lit(max_size))
    )


def _cheapest_capacity(costs: Costs, min_size: int, num_tokens: int) -> int:
    """Return the capacity of at least ``min_size`` with the lowest cost per token, given ``num_tokens`` to pack."""
    return min(
        (cost / min(capacity, num_tokens), capacity)
        for capacity, cost in costs.items()
        if capacity >= min_size
    )[1]
