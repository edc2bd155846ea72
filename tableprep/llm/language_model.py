"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

All training n-grams are counted, without pruning. Orders are combined with Witten-Bell interpolation:
P(w | h) = (c(h w) + r P(w | h')) / (c(h) + r), where h' is h without its first token. The backoff weight r grows with
the number of distinct tokens seen after h, which is estimated from c(h) by Heaps' law, so the filter only needs to
store counts. Unigrams use add-half smoothing, so no text has zero probability.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tableprep.llm.batches import TokenizedTexts, to_struct_array, hash_strings
from tableprep.llm.documents import ROW_KEY, select_texts
from tableprep.llm.frequency_filter import (
    ScoreFinalizer,
    FrequencyFilter,
    Scorer,
    build_filter,
    expected_counts,
    mix_hashes,
    score_in_chunks,
)
from tableprep.llm.unigrams import (
    TOKEN_LOOKUP_SCHEMA,
    Vocabulary,
    count_tokens,
    broadcast_frequent_tokens,
    look_up_tokens,
    split_tokens,
    with_unigram_score,
)
from tableprep.session import session_settings

# Hash of the start-of-text token, which is only used as context and is never predicted.
_START = 1

_HEAPS_EXPONENT = 0.8
_RESERVE_PER_SUCCESSOR = 8.0

_LOW_FOOTPRINT_SETTINGS = {
    # Texts are processed 1 MB at a time, so Spark's 64 MB batches would only take memory away from the filter.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Shuffled counts and probes are several times the filter's size and aren't needed once results are materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class LanguageModel(NamedTuple):
    """Quantised counts of n-grams of up to ``order`` tokens, plus exact unigram counts."""

    order: int
    ngrams: FrequencyFilter
    vocabulary: Vocabulary


def train_language_model(docs_df: DataFrame, order: int = 3) -> LanguageModel:
    """Count the n-grams in all documents, including duplicate rows. An empty text contributes its end token."""
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = select_texts(docs_df)
    with session_settings(docs_df.sparkSession, _LOW_FOOTPRINT_SETTINGS):
        vocabulary = count_tokens(texts)
        ngrams = build_filter(
            texts,
            lambda batch: _hash_ngrams(split_tokens(batch), order)[0],
            order * vocabulary.tokens,
        )
    return LanguageModel(order, ngrams, vocabulary)


def score_documents(
    docs_df: DataFrame,
    model: LanguageModel,
    broadcast_bytes: int = 256 << 20,
    broadcast_tokens: int = 1 << 18,
) -> DataFrame:
    """Return each row's ``score`` (the log10 probability of its text) and the ``with_unigram_score`` columns.

    An empty or null text is a single end token, and identical texts get identical scores. A model trained on no rows
    has only the unknown token, so it scores every text as 0. The filter is broadcast if it fits in ``broadcast_bytes``,
    and exact counts are broadcast for up to ``broadcast_tokens`` tokens. Neither limit affects the results.

    IDs may be null or duplicated. Long texts aren't truncated, other columns are ignored, and empty input gives no rows.
    """
    frequent = broadcast_frequent_tokens(model.vocabulary, broadcast_tokens)
    total = model.vocabulary.smoothed_total
    # Compute both scores in one pass, so each text is tokenized once and a task needs only one Python worker.
    prepare = partial(
        _prepare_scoring,
        order=model.order,
        smoothed_total=total,
        frequent=frequent.broadcast,
    )
    scorer = Scorer(prepare, f"struct<score: double, {TOKEN_LOOKUP_SCHEMA}>")
    with session_settings(docs_df.sparkSession, _LOW_FOOTPRINT_SETTINGS):
        chunks = score_in_chunks(
            select_texts(docs_df), model.ngrams, scorer, broadcast_bytes
        )
        return with_unigram_score(
            [chunk_df.select(*ROW_KEY, "found.*") for chunk_df in chunks],
            frequent.rest,
            total,
        )


def _hash_ngrams(
    tokens: TokenizedTexts, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all n-gram hashes, their mask in an (n-gram length, end position) grid, and each text's start offset."""
    token_offsets = np.cumsum(tokens.counts) - tokens.counts
    unigram_hashes = np.insert(
        hash_strings(tokens.distinct)[tokens.codes], token_offsets, _START
    )
    starts = token_offsets + np.arange(len(token_offsets))
    hashes_by_order = [unigram_hashes]
    for _ in range(1, order):
        hashes_by_order.append(
            mix_hashes(np.roll(hashes_by_order[-1], 1)) + unigram_hashes
        )
    positions = np.arange(len(unigram_hashes)) - np.repeat(starts, tokens.counts + 1)
    valid_mask = positions >= np.arange(order)[:, None]
    return np.stack(hashes_by_order)[valid_mask], valid_mask, starts


def _prepare_scoring(
    texts: pa.Array, order: int, smoothed_total: float, frequent: Broadcast
) -> tuple[np.ndarray, ScoreFinalizer]:
    tokens = split_tokens(texts)
    hashes, valid_mask, starts = _hash_ngrams(tokens, order)

    def finalize(probed_levels: np.ndarray) -> pa.Array:
        levels = np.zeros(valid_mask.shape, np.uint8)
        levels[valid_mask] = probed_levels
        probs = np.minimum((expected_counts(levels[0]) + 0.5) / smoothed_total, 1)
        for suffix_levels, ngram_levels in zip(levels, levels[1:]):
            context_levels = np.roll(suffix_levels, 1)
            # An n-gram can't be more frequent than its prefix or suffix, so clamping removes most false positives.
            np.minimum(
                ngram_levels,
                np.minimum(suffix_levels, context_levels),
                out=ngram_levels,
            )
            context_counts = expected_counts(context_levels)
            backoff_weights = (
                _RESERVE_PER_SUCCESSOR
                * np.maximum(context_counts, 1) ** _HEAPS_EXPONENT
            )
            probs = (expected_counts(ngram_levels) + backoff_weights * probs) / (
                context_counts + backoff_weights
            )
        probs[starts] = 1
        return to_struct_array(
            score=np.add.reduceat(np.log10(probs), starts),
            **look_up_tokens(tokens, frequent.value),
        )

    return hashes, finalize
