"""Score toxicity with a k-nearest-neighbours (k-NN) classifier using TF-IDF cosine similarity.

Terms are words and their prefixes, which capture inflections. A few abusive words would be diluted by the rest of a
long text, so the vocabulary is limited to terms associated with the toxic label, plus a wildcard term that matches
every word. The wildcard lets cosine similarity distinguish an isolated toxic word from a high density of them.
Labelled examples are stored in a broadcast block-max inverted index. The exact nearest neighbours cast a
distance-weighted vote and are returned as evidence. Platt scaling, fitted on the examples' leave-one-out votes,
converts the vote to a probability.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.llm.batches import (
    to_list_array,
    to_struct_array,
    map_texts,
    split_batches,
    split_words,
)
from tableprep.llm.block_max import BlockMaxIndex, build_index
from tableprep.llm.documents import ROW_KEY, bounded_sample, select_texts
from tableprep.sources.scratch import materialize

# Stems are prefixes followed by "*", so the zero-length stem is the wildcard term that matches every word.
_STEM_LENGTHS = (0, 3, 4, 5, 6)
_ANY_WORD = "*"

# Critical value of the likelihood-ratio test for independence of term and label, at p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.1
# With many examples even a weak association is significant, so a term must also increase the odds by this factor.
_MIN_LIFT = 3
# Maximum number of postings in the index, at nine bytes each.
_MAX_POSTINGS = 10_000_000

# A neighbour's weight is 1 / (1 - cosine + _DISTANCE_FLOOR).
_DISTANCE_FLOOR = 0.02
# Smoothing added to the vote share of both classes to keep the log-odds finite.
_VOTE_FLOOR = 0.02


class ToxicityModel(NamedTuple):
    """The broadcast example index, the number of neighbours (k), and the Platt scaling slope and intercept."""

    examples: Broadcast
    neighbours: int
    calibration: tuple[float, float]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 15,
    max_examples: int = 20_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Train a ``k``-nearest-neighbours model on at most ``max_examples`` labelled documents.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Document frequencies are computed over all of
    ``docs``. Label rows with a null or no matching document are ignored, and an ID with conflicting labels is treated
    as toxic. Exact and near duplicates with the same label count as one example.
    """
    texts = select_texts(docs)
    examples = materialize(_select_examples(texts, labels, max_examples))
    vocabulary = pa.array(
        [_ANY_WORD, *_select_discriminative_terms(examples, max_terms - 1)]
    )
    idf = _compute_idf(texts, vocabulary)
    index, example_labels = _index_examples(examples, vocabulary, idf)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, idf, tuple(index), example_labels)
    )

    nearest = _find_nearest_neighbours(F.col("text"), broadcast_index, k + 1)[
        "neighbours"
    ]
    leave_one_out = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["doc_id"] != F.col("doc_id")),
        1,
        k,
    )
    votes = (
        examples.withColumn("nearest", nearest)
        .select(_log_odds(leave_one_out).alias("vote"), "toxic")
        .toArrow()
    )
    votes = votes.sort_by([("vote", "ascending"), ("toxic", "ascending")])
    return ToxicityModel(
        broadcast_index,
        k,
        _fit_platt_scaling(votes["vote"].to_numpy(), votes["toxic"].to_numpy()),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's toxicity probability as ``score``, with the matched ``terms`` and nearest ``neighbours``.

    The score depends only on the text, so identical texts get the same result. Ties between neighbours are broken
    deterministically. If a text has no words or the model has no examples, there are no neighbours and the text is
    scored as a unanimous non-toxic vote.
    IDs may be null or duplicated. Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    matches = select_texts(docs).withColumn(
        "found",
        _find_nearest_neighbours(F.col("text"), model.examples, model.neighbours),
    )
    slope, intercept = model.calibration
    score = 1 / (1 + F.exp(-slope * _log_odds(F.col("found.neighbours")) - intercept))
    return matches.select(
        *ROW_KEY, score.alias("score"), "found.terms", "found.neighbours"
    )


def _select_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("toxic")
    )
    labelled = texts.join(
        F.broadcast(bounded_sample(valid_labels, "doc_id", limit)), "doc_id"
    )
    # Deduplicate on the min and max shingle hash, or near duplicates would make a text's rare words look significant.
    shingle_hashes = F.transform(
        "words",
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
    )
    labelled = labelled.withColumn("words", F.split("text", " ")).withColumn(
        "phrases", shingle_hashes
    )
    duplicate_groups = labelled.groupBy(
        "toxic", F.array_min("phrases"), F.array_max("phrases")
    )
    representative = F.min(
        F.struct("text_hash", "doc_id", F.make_valid_utf8("text").alias("text"))
    ).alias("first")
    return duplicate_groups.agg(representative).select("first.*", "toxic")


def _select_discriminative_terms(examples: DataFrame, limit: int) -> list[str]:
    """Select terms with high lift in toxic examples that are also significant by Dunning's log-likelihood ratio."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            terms, rows, term_ids, _ = _count_terms(batch["text"])
            toxic_freq = np.bincount(
                term_ids[np.asarray(batch["toxic"])[rows]], minlength=len(terms)
            )
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": toxic_freq,
                    "holders": np.bincount(term_ids, minlength=len(terms)),
                }
            )

    num_docs, num_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    if not 0 < num_toxic < num_docs:
        return []
    partial_counts = examples.select("text", "toxic").mapInArrow(
        count_doc_frequencies, "term string, toxic long, holders long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("holders").alias("holders")
    )
    toxic_freq = F.col("toxic")
    doc_freq = F.col("holders")
    toxic_rate = num_toxic / num_docs
    observed_and_expected = [
        (toxic_freq, doc_freq * toxic_rate),
        (doc_freq - toxic_freq, doc_freq * (1 - toxic_rate)),
        (num_toxic - toxic_freq, (num_docs - doc_freq) * toxic_rate),
        (
            num_docs - doc_freq - num_toxic + toxic_freq,
            (num_docs - doc_freq) * (1 - toxic_rate),
        ),
    ]
    llr = 2 * sum(
        F.when(obs > 0, obs * F.log(obs / exp)).otherwise(0)
        for obs, exp in observed_and_expected
    )
    has_min_lift = toxic_freq / num_toxic >= _MIN_LIFT * (doc_freq - toxic_freq) / (
        num_docs - num_toxic
    )
    discriminative_terms = counts.filter(
        has_min_lift & (llr >= _SIGNIFICANCE_THRESHOLD)
    )
    return [
        row.term for row in discriminative_terms.orderBy(llr.desc(), "term").take(limit)
    ]


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    doc_terms = texts.select(
        F.explode_outer(_term_counts(vocabulary)["term"]).alias("term")
    )
    doc_freq = dict(doc_terms.groupBy("term").count().collect())
    # Every text has either the wildcard (term 0) or no terms at all, in which case it explodes to null.
    num_docs = doc_freq.get(0, 0) + doc_freq.get(None, 0)
    return 1 + np.log(
        (1 + num_docs)
        / (
            1
            + np.array([doc_freq.get(term_id, 0) for term_id in range(len(vocabulary))])
        )
    )


def _index_examples(
    examples: DataFrame, vocabulary: pa.Array, idf: np.ndarray
) -> tuple[BlockMaxIndex, pa.Table]:
    vectorized = materialize(
        examples.select(
            "text_hash", "doc_id", "toxic", _term_counts(vocabulary).alias("counts")
        )
    )
    if (vectorized.agg(F.sum(F.size("counts") + 1)).first()[0] or 0) > _MAX_POSTINGS:
        raise ValueError(
            "the index would be too large to broadcast; lower max_examples or max_terms"
        )
    table = vectorized.toArrow().sort_by(
        [("text_hash", "ascending"), ("toxic", "ascending")]
    )
    count_vectors = table["counts"].combine_chunks()
    rows = pc.list_parent_indices(count_vectors).to_numpy()
    term_ids, counts = (field.to_numpy() for field in count_vectors.flatten().flatten())
    weights = _normalized_tfidf(rows, counts, idf[term_ids])
    # Cluster examples into blocks by their top-ranked term, which keeps the other blocks' upper bounds low.
    top_terms = np.full(len(table), len(vocabulary))
    np.minimum.at(top_terms, rows[term_ids > 0], term_ids[term_ids > 0])
    order = np.lexsort(
        [np.bincount(rows, weights * (term_ids == 0), len(table)).round(6), top_terms]
    )
    index = build_index(np.argsort(order)[rows], term_ids, weights, len(vocabulary))
    return index, table.select(["doc_id", "toxic"]).take(order)


def _term_counts(vocabulary: pa.Array) -> Column:
    def vectorize(texts: pa.Array) -> pa.Array:
        _, rows, term_ids, counts = _count_terms(texts, vocabulary)
        return to_list_array(
            to_struct_array(term=term_ids, uses=counts),
            np.bincount(rows, minlength=len(texts)),
        )

    return map_texts(F.col("text"), vectorize, "array<struct<term: long, uses: long>>")


def _find_nearest_neighbours(
    text: Column, broadcast_index: Broadcast, k: int
) -> Column:
    def search(texts: pa.Array) -> pa.Array:
        vocabulary, idf, index_arrays, example_labels = broadcast_index.value
        index = BlockMaxIndex(*index_arrays)
        _, rows, term_ids, counts = _count_terms(texts, vocabulary)
        offsets = np.searchsorted(rows, np.arange(1, len(texts)))
        queries = zip(
            np.split(term_ids, offsets),
            np.split(_normalized_tfidf(rows, counts, idf[term_ids]), offsets),
        )
        hits, similarities = zip(*(index.nearest(*query, k) for query in queries))
        doc_id, toxic = (
            column.combine_chunks()
            for column in example_labels.take(np.concatenate(hits)).columns
        )
        neighbours = to_struct_array(
            doc_id=doc_id, toxic=toxic, cosine=np.concatenate(similarities)
        )
        matched_terms = to_list_array(
            vocabulary.take(term_ids[term_ids > 0]),
            np.bincount(rows[term_ids > 0], minlength=len(texts)),
        )
        return to_struct_array(
            terms=matched_terms,
            neighbours=to_list_array(neighbours, list(map(len, hits))),
        )

    result_type = "terms array<string>, neighbours array<struct<doc_id: long, toxic: boolean, cosine: double>>"
    return map_texts(text, search, result_type)


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, *tuple[np.ndarray, ...]]:
    """Return the vocabulary and a sparse document-term matrix in COO format, as rows, term IDs and counts.

    The vocabulary defaults to all terms in ``texts``.
    """
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
    word_lengths = pc.utf8_length(words.distinct)
    word_forms = [words.distinct]
    for stem_length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.distinct, 0, stem_length), "*", ""
        )
        word_forms.append(
            pc.if_else(pc.greater_equal(word_lengths, stem_length), stems, None)
        )
    all_terms = pa.concat_arrays(word_forms)
    vocabulary = all_terms.drop_null().unique() if vocabulary is None else vocabulary
    word_term_ids = (
        pc.index_in(all_terms, value_set=vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(word_forms), -1)
    )
    term_ids = word_term_ids[:, words.codes]
    packed_keys, counts = np.unique(
        (words.rows << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return vocabulary, packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _normalized_tfidf(
    rows: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = np.sqrt(counts) * idf
    return weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _log_odds(neighbours: Column) -> Column:
    def sum_weights(voters: Column) -> Column:
        return F.aggregate(
            voters,
            F.lit(0.0),
            lambda acc, x: acc + 1 / (1 - x["cosine"] + _DISTANCE_FLOOR),
        )

    toxic_weight = sum_weights(F.filter(neighbours, lambda x: x["toxic"]))
    toxic_share = F.coalesce(
        F.try_divide(toxic_weight, sum_weights(neighbours)), F.lit(0.0)
    )
    return F.log((toxic_share + _VOTE_FLOOR) / (1 - toxic_share + _VOTE_FLOOR))


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of the labels on the vote log-odds, regularized towards slope 1 and intercept 0."""
    inputs = np.column_stack([logits, np.ones(len(logits))])
    prior = np.array([1.0, 0.0])
    # This matrix is an upper bound on the Hessian of the loss, so steps scaled by its inverse can't overshoot.
    preconditioner = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    coefficients = prior.copy()
    for _ in range(2000):
        errors = 1 / (1 + np.exp(-(inputs @ coefficients))) - labels
        update = preconditioner @ (errors @ inputs + coefficients - prior)
        coefficients -= update
        if np.abs(update).max() < 1e-6:
            break
    return float(coefficients[0]), float(coefficients[1])
