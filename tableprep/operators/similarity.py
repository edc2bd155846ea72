"""Near-duplicate text detection using blocking keys to avoid an all-pairs comparison."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.functions.text import words
from tableprep.operators.frames import repartition_by_keys
from tableprep.operators.joins import join_lookup, force_shuffle_join
from tableprep.sources.scratch import materialize

# Number of character boundaries per block when hashing prefixes.
_BLOCK_GAPS = 512

# Maximum number of words dropped from a short word set to generate its subset signatures.
_MAX_DROPPED = 2

# Long word sets go through MinHash LSH first, which cheaply matches most members of a large duplicate cluster.
_BANDS = 12
_HASHES_PER_BAND = 5

# Sets sharing a frequent word are salted into tiles of about this size to limit join skew.
_TILE_HOLDERS = 1_000


def one_edit_keys(text: Column, min_length: int) -> Column:
    """Return blocking keys that two distinct strings share if and only if their Levenshtein distance is 1.

    Each key hashes the prefix and suffix around a wildcard that replaces a character or sits at a character boundary.
    Strings shorter than ``min_length`` get no keys.
    """
    length = F.length(text)

    def make_key(prefix: Column, suffix: Column) -> Column:
        return F.unhex(F.md5(F.concat(prefix, suffix)))

    def make_edit_keys(digests: Column) -> Column:
        insertion_keys = F.zip_with(digests["before"], digests["after"], make_key)
        substitution_keys = F.zip_with(
            F.slice(digests["before"], 1, length),
            F.slice(digests["after"], 2, length),
            make_key,
        )
        return F.concat(insertion_keys, substitution_keys)

    prefix_digests = _prefix_digests(text)
    suffix_digests = F.reverse(_prefix_digests(F.reverse(text)))
    # Wrap the digests in a single-element array so they are computed once for both kinds of key.
    wrapped_digests = F.array(
        F.struct(prefix_digests.alias("before"), suffix_digests.alias("after"))
    )
    return F.when(
        length >= max(min_length, 1),
        F.flatten(F.transform(wrapped_digests, make_edit_keys)),
    )


def _prefix_digests(text: Column) -> Column:
    """Return a digest of every prefix of ``text``, including the empty prefix and the full string.

    Prefixes ending in the same block reuse the digest of the text before it, to avoid rehashing a long string
    at every position.
    """

    def make_block(start: Column) -> Column:
        block_text = F.substr(text, start + 1, F.lit(_BLOCK_GAPS - 1))
        return F.struct(
            F.md5(F.left(text, start)).alias("earlier"), block_text.alias("own")
        )

    def hash_prefixes(block: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.length(block["own"]))
        return F.transform(
            offsets,
            lambda offset: F.md5(
                F.concat(block["earlier"], F.left(block["own"], offset))
            ),
        )

    block_starts = F.sequence(F.lit(0), F.length(text), F.lit(_BLOCK_GAPS))
    return F.flatten(F.transform(F.transform(block_starts, make_block), hash_prefixes))


def find_near_duplicates(
    df: DataFrame, text: str, threshold: Fraction, key: str = "id"
) -> DataFrame:
    """Find rows whose word set has a Jaccard ``similarity`` of at least ``threshold`` to a row with a lower ``key``.

    ``duplicate_of`` is the key of one such row. Identical sets are deduplicated first. Each distinct set is then
    compared only with the lowest-keyed set for each of its signatures, so the cost stays linear however many sets
    share a signature. This is exhaustive for short sets (up to 14 words at a threshold of 0.8). Longer sets that
    remain unmatched are then joined on their rarest words. Every match is verified, and there are no false negatives.
    """
    word_sets = df.select(
        F.col(key).alias("id"),
        F.array_sort(F.array_distinct(words(text))).alias("words"),
    )
    word_sets = materialize(word_sets).filter(F.size("words") > 0)
    distinct_sets = materialize(
        word_sets.groupBy("words").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    canonical_sets = distinct_sets.filter("copies > 1").select(
        "words", F.col("id").alias("duplicate_of")
    )
    exact_matches = join_lookup(word_sets, canonical_sets, ["words"], "inner").filter(
        "duplicate_of < id"
    )

    hashed_sets = distinct_sets.select(
        "id", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes")
    )
    max_short_size = math.ceil((_MAX_DROPPED + 1) / (1 - threshold)) - 1
    short_sets = hashed_sets.filter(F.size("hashes") <= max_short_size)
    long_or_borderline_sets = hashed_sets.filter(
        F.size("hashes") >= math.ceil((max_short_size + 1) * threshold)
    )
    signatures = _subset_signatures(short_sets, threshold).unionByName(
        _band_signatures(long_or_borderline_sets)
    )
    signature_matches = materialize(
        _verify_candidates(_signature_candidates(signatures), distinct_sets, threshold)
    )
    candidates = _prefix_filter_candidates(
        long_or_borderline_sets,
        signature_matches.select("id"),
        threshold,
        max_short_size,
    )
    near_matches = signature_matches.union(
        _verify_candidates(candidates, distinct_sets, threshold)
    )
    return near_matches.union(
        exact_matches.select("id", "duplicate_of", F.lit(1.0))
    ).toDF(key, "duplicate_of", "similarity")


def _verify_candidates(
    candidates: DataFrame, distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each ``id``, return the lowest candidate ID whose Jaccard similarity meets ``threshold``."""
    overlap = F.size(F.array_intersect("words", "earlier_words"))
    union_size = F.size("words") + F.size("earlier_words") - overlap
    earlier_sets = distinct_sets.select("id", F.col("words").alias("earlier_words"))
    return (
        join_lookup(
            join_lookup(candidates, distinct_sets, ["id"], "inner"),
            earlier_sets,
            {"id": "duplicate_of"},
            "inner",
        )
        .filter(overlap * threshold.denominator >= union_size * threshold.numerator)
        .groupBy("id")
        .agg(
            F.min("duplicate_of").alias("duplicate_of"),
            F.min_by(overlap / union_size, "duplicate_of").alias("similarity"),
        )
    )


def _prefix_filter_candidates(
    hashed_sets: DataFrame,
    matched_ids: DataFrame,
    threshold: Fraction,
    max_short_size: int,
) -> DataFrame:
    """Return all candidate pairs of an unmatched ``id`` and a lower ``duplicate_of`` where either set is long.

    With words sorted rarest first, the overlap of two sets is bounded by the words each has ``left`` from their first
    shared word onward (Xiao et al., 2008). This bound is checked on buckets of (word, size, words left) before any
    sets are paired, so boilerplate only produces a pair if it alone could meet the threshold.
    """
    tokens = hashed_sets.select(
        "id", F.size("hashes").alias("size"), F.explode_outer("hashes").alias("word")
    )
    ranked = join_lookup(
        force_shuffle_join(tokens), tokens.groupBy("word").count(), ["word"], "inner"
    )
    position = F.row_number().over(Window.partitionBy("id").orderBy("count", "word"))
    ranked = ranked.withColumn("left", F.col("size") - position + 1)
    in_prefix = (
        F.col("left") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    prefix_tokens = materialize(
        ranked.filter(in_prefix & (F.col("count") > 1)).drop("count")
    )

    bucket_keys = ["word", "size", "left"]
    renames = {"size": "other_size", "left": "other_left", "id": "duplicate_of"}
    buckets = prefix_tokens.groupBy(bucket_keys).agg(
        F.ceil(F.count("*") / _TILE_HOLDERS).alias("tiles")
    )
    max_overlap = F.least("left", "other_left")
    min_union_size = F.col("size") + F.col("other_size") - max_overlap
    bucket_pairs = join_lookup(
        buckets.drop("tiles"), buckets.withColumnsRenamed(renames), ["word"], "inner"
    ).filter(
        (max_overlap * threshold.denominator >= min_union_size * threshold.numerator)
        & (F.greatest("size", "other_size") > max_short_size)
    )
    probes = join_lookup(
        join_lookup(prefix_tokens, matched_ids, ["id"], "anti"),
        bucket_pairs,
        bucket_keys,
        "inner",
    )
    probes = probes.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    postings = join_lookup(prefix_tokens, buckets, bucket_keys, "inner").withColumn(
        "tile", F.pmod(F.xxhash64("id"), "tiles")
    )
    join_keys = ["word", "other_size", "other_left", "tile"]
    pairs = force_shuffle_join(repartition_by_keys(probes, *join_keys)).join(
        postings.withColumnsRenamed(renames), join_keys
    )
    return pairs.filter("duplicate_of < id").select("id", "duplicate_of").distinct()


def _signature_candidates(signed: DataFrame) -> DataFrame:
    """Pair each ``id`` with the lowest eligible ``duplicate_of`` for each of its signatures."""
    min_ids = F.array(
        *(
            F.min(F.when(F.col("dropped") <= limit, F.col("id")))
            for limit in range(_MAX_DROPPED + 1)
        )
    )
    buckets = signed.groupBy("signature").agg(
        min_ids.alias("earliest"), F.count("*").alias("holders")
    )
    joined = join_lookup(
        force_shuffle_join(signed),
        buckets.filter("holders > 1"),
        ["signature"],
        "inner",
    )
    return (
        joined.selectExpr("id", "earliest[spare] AS duplicate_of")
        .filter("duplicate_of < id")
        .distinct()
    )


def _subset_signatures(hashed_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per subset that could be a set's intersection with a similar set.

    ``dropped`` is the number of words removed, and ``spare`` is how many extra words the other set may have. A
    subset's signature is the XOR of its word hashes, so dropping a word takes a single XOR.
    """
    size = F.size("hashes")
    drop_limit = F.floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )
    full_signature = F.aggregate(
        "hashes",
        F.lit(0).cast("long"),
        lambda acc, word_hash: acc.bitwiseXOR(word_hash),
    )
    subsets = hashed_sets.withColumns(
        {"signature": full_signature, "dropped": F.lit(0), "last": size + 1}
    )
    for _ in range(_MAX_DROPPED):
        # Drop positions in descending order so each subset is generated once. Position 0 drops nothing.
        max_position = F.when(
            F.col("dropped") < drop_limit, F.greatest(F.col("last") - 1, F.lit(0))
        ).otherwise(0)
        dropped_hash = F.when(
            F.col("position") > 0, F.element_at("hashes", F.col("position"))
        ).otherwise(0)
        subsets = subsets.withColumn(
            "position", F.explode(F.sequence(F.lit(0), max_position))
        ).select(
            "id",
            "hashes",
            F.col("signature").bitwiseXOR(dropped_hash).alias("signature"),
            (F.col("dropped") + (F.col("position") > 0).cast("int")).alias("dropped"),
            F.col("position").alias("last"),
        )
    max_union_size = F.floor(
        (size - F.col("dropped")) * threshold.denominator / threshold.numerator
    )
    max_extra_words = F.least(max_union_size - size, F.lit(_MAX_DROPPED)).cast("int")
    return subsets.select("id", "signature", "dropped", max_extra_words.alias("spare"))


def _band_signatures(hashed_sets: DataFrame) -> DataFrame:
    def min_hash(seed: int) -> Column:
        return F.array_min(
            F.transform(
                "hashes", lambda word_hash: F.xxhash64("band", F.lit(seed), word_hash)
            )
        )

    signature = F.xxhash64(*(min_hash(seed) for seed in range(_HASHES_PER_BAND)))
    banded = hashed_sets.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(_BANDS)))
    )
    return banded.select(
        "id",
        signature.alias("signature"),
        F.lit(0).alias("dropped"),
        F.lit(0).alias("spare"),
    )
