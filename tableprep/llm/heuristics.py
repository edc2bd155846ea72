"""Inexpensive text metrics and the overlapping heuristic labellers that use them to vote on quality."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tableprep.llm.batches import to_struct_array, map_texts, split_words

# Each pattern defines a metric: the fraction of a text's words that match it.
_WORD_PATTERNS = {
    "plain": r"""^[("'¿¡]?\p{Lu}?[\p{Ll}\p{Lo}\pM'’-]+[)"']?[.,;:!?]?$""",
    "short": r"^[\p{Ll}\p{Lo}\pM]{1,3}$",
    "capitals": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "symbols": r"[#$%&*|<>^~\\{}\p{So}]",
    "mark_runs": r"[^\pL\pN\pM.,:;()\"'-]{2}",
    "sentence_ends": r"""[\pL\pN][)"']?[.!?。]["']?$""",
}
_METRICS = [
    "n_words",
    *_WORD_PATTERNS,
    "letters",
    "stutters",
    "top_word",
    "variety",
    "repeated_pairs",
]


class Labeller(NamedTuple):
    """A labelling function: votes bad if its SQL condition on the metrics holds, else good. Abstains on short texts."""

    objects_if: str
    min_words: int


LABELLERS = {
    "many_symbols": Labeller("symbols > 0.25", 2),
    "runs_of_marks": Labeller("mark_runs > 0.25", 2),
    "shouting": Labeller("capitals > 0.5", 2),
    "stuttering": Labeller("stutters > 0.3", 8),
    "few_plain_words": Labeller("plain < 0.6", 20),
    "few_letters": Labeller("letters < 0.7", 40),
    "one_word_dominates": Labeller("top_word > 0.3", 30),
    "small_vocabulary": Labeller("variety < 2", 30),
    "repeated_phrases": Labeller("repeated_pairs > 0.6", 30),
    "no_function_words": Labeller("short < 0.05", 40),
    "no_sentences": Labeller("sentence_ends < 0.01", 100),
}


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of text metrics, all 0 for a text with no words.

    Contains ``n_words``, the fraction of words matching each pattern, ``letters`` (fraction of characters that are
    letters), ``stutters`` (fraction of words repeating the previous word), ``top_word`` (relative frequency of the most
    common word), ``variety`` (distinct words / sqrt(total words)) and ``repeated_pairs`` (duplicate bigram fraction).
    """
    return map_texts(
        text, _compute_batch_metrics, ", ".join(f"{name} double" for name in _METRICS)
    )


def apply_labellers(labellers: Mapping[str, Labeller]) -> Column:
    """Return a struct of the labellers' votes. The metrics must be available as columns."""
    votes = {
        name: F.when(F.col("n_words") >= min_words, ~F.expr(is_bad))
        for name, (is_bad, min_words) in labellers.items()
    }
    return F.struct(*(vote.alias(name) for name, vote in votes.items()))


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    words, num_texts = split_words(texts), len(texts)
    word_counts = np.maximum(words.counts, 1)
    match_counts = {
        name: words.total(pc.match_substring_regex(words.distinct, regex))
        for name, regex in _WORD_PATTERNS.items()
    }
    char_counts = words.total(pc.utf8_length(words.distinct))
    non_letter_counts = words.total(
        pc.count_substring_regex(words.distinct, r"[^\pL\pM]")
    )

    # A term is a distinct (text, word) pair.
    terms, term_ids, term_counts = np.unique(
        words.rows << 32 | words.codes, return_inverse=True, return_counts=True
    )
    term_rows = terms >> 32
    max_term_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_term_counts, term_rows, term_counts)
    bigrams = (term_ids[:-1] << 32 | term_ids[1:])[words.rows[:-1] == words.rows[1:]]
    bigrams, bigram_counts = np.unique(bigrams, return_counts=True)
    return to_struct_array(
        n_words=words.counts.astype(float),
        **{name: count / word_counts for name, count in match_counts.items()},
        letters=(char_counts - non_letter_counts) / np.maximum(char_counts, 1),
        stutters=np.bincount(words.rows[1:], term_ids[:-1] == term_ids[1:], num_texts)
        / word_counts,
        top_word=max_term_counts / word_counts,
        variety=np.bincount(term_rows, minlength=num_texts) / np.sqrt(word_counts),
        repeated_pairs=np.bincount(
            term_rows[bigrams >> 32], bigram_counts - 1, num_texts
        )
        / word_counts,
    )
