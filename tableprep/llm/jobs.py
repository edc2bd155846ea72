"""Jobs that run each corpus operator on a folder of Parquet tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm import (
    decontamination,
    exact_dedup,
    language_model,
    packing,
    quality,
    sharding,
    simhash,
    toxicity,
)
from tableprep.llm.documents import in_fold
from tableprep.llm.host_reputation import filter_urls
from tableprep.llm.secret_scan import KNOWN_KINDS, find_secrets
from tableprep.llm.tokenizer import Tokenizer
from tableprep.llm.urls import Rule
from tableprep.sources.scratch import create_scratch_dir
from tableprep.sources.tables import SourceTables

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Punctuation that is common in spam but rare in prose and markup, and the spam threshold in matches per character.
_SPAM_PATTERN = r"[#$%&*]{3}|!!| \| "
_SPAM_DENSITY = 0.01


def corpus_tables(spark: SparkSession, folder: str) -> SourceTables:
    """Return the source tables of the corpus in ``folder``."""
    return SourceTables(spark, folder, SCHEMAS)


def score_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model and a unigram baseline, holding 20% out of training."""
    docs_df = corpus_tables(spark, folder)["documents"]
    is_held_out = in_fold(1)
    model = language_model.train_language_model(docs_df.filter(~is_held_out))
    return language_model.score_documents(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints (three-word shingles) are within a Hamming distance of 2."""
    groups_df = simhash.mark_near_duplicates(corpus_tables(spark, folder)["documents"])
    fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups_df.select("doc_id", fingerprint, "component_id", "group_size", "kept")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's rate of blocked or spam pages."""
    is_spam = F.regexp_count("html", F.lit(_SPAM_PATTERN)) > _SPAM_DENSITY * F.length(
        "html"
    )
    return filter_urls(corpus_tables(spark, folder)["pages"], is_spam, URL_RULES)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for those in ``KNOWN_KINDS``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.concat_ws(",", spans)

    return find_secrets(corpus_tables(spark, folder)["documents"]).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*KNOWN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items they match."""
    tables = corpus_tables(spark, folder)
    spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return decontamination.measure_contamination(
        tables["documents"], tables["benchmark"]
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.concat_ws(",", spans).alias("word_spans"),
    )


def shard_documents(
    spark: SparkSession, folder: str, output_dir: str | None = None, shards: int = 64
) -> DataFrame:
    """Write the documents to shards by ID and return the written rows with their shard assignments."""
    sharded_df = sharding.assign_shards(
        corpus_tables(spark, folder)["documents"], sharding.numbered_shards(shards)
    )
    return sharding.write_shards(
        sharded_df, output_dir or f"{create_scratch_dir(spark, 'shards')}/documents"
    )


def pack_sequences(
    spark: SparkSession, folder: str, rank_file: str | None = None
) -> DataFrame:
    """Pack documents into training sequences of 512 to 8,192 tokens, returning one row per document piece."""
    docs_df = corpus_tables(spark, folder)["documents"]
    return packing.pack_documents(docs_df, Tokenizer(spark, rank_file)).drop(
        "text_hash"
    )


def find_exact_duplicates(
    spark: SparkSession,
    folder: str,
    index_dir: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Group documents that are identical ignoring whitespace, including those already indexed at ``index_dir``.

    Passing a ``batch`` name makes index inserts idempotent across reruns.
    """
    return exact_dedup.mark_exact_duplicates(
        corpus_tables(spark, folder)["documents"], index_dir, batch
    ).drop("text_hash")


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with supporting evidence, holding 20% of the labels out of training."""
    tables = corpus_tables(spark, folder)
    is_held_out = in_fold(0)
    model = toxicity.train_toxicity_model(
        tables["documents"], tables["labels"].filter(~is_held_out)
    )
    return toxicity.score_toxicity(tables["documents"], model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.concat_ws(",", "terms").alias("terms"),
        F.concat_ws(",", F.col("neighbours.doc_id").cast("array<string>")).alias(
            "nearest_examples"
        ),
    )


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a model trained only on heuristic labels, and flag the documents to keep."""
    docs_df = corpus_tables(spark, folder)["documents"]
    return quality.score_quality(docs_df, quality.train_quality_model(docs_df)).drop(
        "text_hash"
    )


JOBS = (
    rate_quality,
    rate_toxicity,
    score_fluency,
    scan_secrets,
    judge_urls,
    find_exact_duplicates,
    find_near_duplicates,
    find_contamination,
    shard_documents,
    pack_sequences,
)
