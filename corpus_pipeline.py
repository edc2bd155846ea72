"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. The four filter stages preserve all input columns, regardless of their names. Edge
cases are handled as described in ``tableprep.llm.documents``, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tableprep.llm.decontamination import drop_contaminated
from tableprep.llm.exact_dedup import drop_exact_duplicates
from tableprep.llm.jobs import corpus_tables
from tableprep.llm.packing import pack_documents
from tableprep.llm.quality import drop_low_quality, train_quality_model
from tableprep.llm.simhash import drop_near_duplicates
from tableprep.llm.tokenizer import Tokenizer
from tableprep.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``docs`` and drop the rows it rejects, including null, empty and blank texts."""
    return drop_low_quality(docs, train_quality_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 2, keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, corpus_tables(spark, sf_dir)["benchmark"])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences, returning one row per document chunk."""
    return pack_documents(docs, Tokenizer(spark)).drop("text_hash")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = corpus_tables(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
