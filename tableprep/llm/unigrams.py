"""Exact token counts and an add-half smoothed unigram score, used as the baseline for other language models.

Texts are tokenized by lowercasing ASCII letters, splitting on whitespace and appending an end-of-text token.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.batches import (
    TokenizedTexts,
    to_list_array,
    split_batches,
    split_words,
)
from tableprep.operators.frames import union_all
from tableprep.operators.joins import join_lookup, force_shuffle_join
from tableprep.sources.scratch import materialize

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""

# Maximum token length in bytes. Together with the limit on the number of tokens, this bounds the broadcast size.
_LONGEST_BROADCAST_TOKEN = 32

# Per-text result of the broadcast lookup: token count, total gain of the frequent tokens, and unmatched tokens.
TOKEN_LOOKUP_SCHEMA = "n_tokens: long, frequent_gain: double, others: array<string>"


class Vocabulary(NamedTuple):
    """A corpus vocabulary: a materialized table of ``token`` and ``count``, plus summary totals."""

    counts: DataFrame
    tokens: int
    distinct_by_magnitude: dict[int, int]  # keyed by floor(log2(count))

    @property
    def smoothed_total(self) -> float:
        """The add-half smoothing denominator, treating all unseen tokens as one extra vocabulary entry."""
        return self.tokens + 0.5 * (sum(self.distinct_by_magnitude.values()) + 1)


class FrequentTokens(NamedTuple):
    """Token counts split into a broadcast Arrow table of frequent tokens and a DataFrame of the rest."""

    broadcast: Broadcast
    rest: DataFrame


def split_tokens(texts: pa.Array) -> TokenizedTexts:
    """Tokenize each text into ASCII-lowercased words followed by the end-of-text token."""
    words = split_words(pc.ascii_lower(texts))
    distinct = pa.concat_arrays(
        [words.distinct, pa.array([_END_TOKEN], words.distinct.type)]
    )
    codes = np.insert(words.codes, np.cumsum(words.counts), len(words.distinct))
    return TokenizedTexts(
        distinct,
        codes,
        np.repeat(np.arange(len(texts)), words.counts + 1),
        words.counts + 1,
    )


def count_tokens(texts: DataFrame) -> Vocabulary:
    """Build a vocabulary by counting the tokens in the ``text`` column."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = split_tokens(batch["text"])
            yield pa.record_batch(
                {"token": tokens.distinct, "count": np.bincount(tokens.codes)}
            )

    partials = texts.select(F.make_valid_utf8("text").alias("text")).mapInArrow(
        count_per_batch, "token string, count long"
    )
    counts = materialize(partials.groupBy("token").agg(F.sum("count").alias("count")))
    magnitudes = (
        counts.groupBy(F.length(F.bin("count")) - 1)
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    return Vocabulary(
        counts,
        sum(row[2] for row in magnitudes),
        {row[0]: row[1] for row in magnitudes},
    )


def broadcast_frequent_tokens(vocabulary: Vocabulary, limit: int) -> FrequentTokens:
    """Broadcast up to ``limit`` of the most frequent tokens, which cover most text and include the hot join keys."""
    is_short = F.octet_length("token") <= _LONGEST_BROADCAST_TOKEN
    is_frequent = (
        F.col("count") >= _frequent_count_threshold(vocabulary, limit)
    ) & is_short
    counts = vocabulary.counts
    broadcast = counts.sparkSession.sparkContext.broadcast(
        counts.filter(is_frequent).toArrow()
    )
    return FrequentTokens(broadcast, counts.filter(~is_frequent))


def look_up_tokens(
    tokens: TokenizedTexts, frequent: pa.Table
) -> dict[str, pa.Array | np.ndarray]:
    """Look up tokens in ``frequent`` and return the ``TOKEN_LOOKUP_SCHEMA`` fields for each text.

    A token's gain is the log10 ratio of its probability to that of an unseen token.
    """
    indices = (
        pc.index_in(frequent["token"], value_set=tokens.distinct)
        .fill_null(-1)
        .to_numpy()
    )
    counts = np.zeros(len(tokens.distinct))
    counts[indices[indices >= 0]] = frequent["count"].to_numpy()[indices >= 0]
    is_unmatched = counts[tokens.codes] == 0
    unmatched = to_list_array(
        tokens.distinct.take(tokens.codes[is_unmatched]), tokens.total(counts == 0)
    )
    return {
        "n_tokens": tokens.counts,
        "frequent_gain": tokens.total(np.log10(2 * counts + 1)),
        "others": unmatched,
    }


def with_unigram_score(
    parts: Sequence[DataFrame], rare_counts: DataFrame, smoothed_total: float
) -> DataFrame:
    """Replace the ``TOKEN_LOOKUP_SCHEMA`` columns with ``n_tokens``, ``n_known`` and the log10 ``base_score``.

    ``n_known`` counts in-vocabulary tokens. The ``parts`` are materialized sequentially and then unioned. The
    vocabulary grows with the corpus, so tokens missing from the broadcast table are looked up with a join.
    """
    passthrough_cols = [
        name
        for name in parts[0].columns
        if name not in ("n_tokens", "frequent_gain", "others")
    ]
    row_id = F.monotonically_increasing_id() * len(parts)
    df = union_all(
        materialize(part.withColumn("row", row_id + index))
        for index, part in enumerate(parts)
    )

    unmatched = force_shuffle_join(df.select("row", F.explode("others").alias("token")))
    rare = join_lookup(unmatched, rare_counts, ["token"], "inner").groupBy("row")
    rare = rare.agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(2 * F.col("count") + 1)).alias("rare_gain"),
    )
    all_unseen_score = F.col("n_tokens") * math.log10(0.5 / smoothed_total)
    df = df.withColumn("n_frequent", F.col("n_tokens") - F.size("others")).drop(
        "others"
    )
    return df.join(rare, "row", "left").select(
        *passthrough_cols,
        "n_tokens",
        (F.col("n_frequent") + F.zeroifnull("n_rare")).alias("n_known"),
        (all_unseen_score + F.col("frequent_gain") + F.zeroifnull("rare_gain")).alias(
            "base_score"
        ),
    )


def _frequent_count_threshold(vocabulary: Vocabulary, limit: int) -> int:
    """Return the smallest power-of-two count threshold that at most ``limit`` tokens meet."""
    for magnitude, n_distinct in sorted(
        vocabulary.distinct_by_magnitude.items(), reverse=True
    ):
        limit -= n_distinct
        if limit < 0:
            return 2 << magnitude
    return 1
