"""A five-stage pipeline that builds a training mix from raw documents.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full
output of the previous stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from carespine.llm.decontamination import drop_contaminated
from carespine.llm.jobs import cycling_weights, read_corpus_table, surrogate_key
from carespine.llm.language_id import drop_unidentified, train_identifier
from carespine.llm.mixing import Mixture, mix_sources
from carespine.llm.near_duplicates import drop_near_duplicates
from carespine.llm.shingles import SimilarityConfig
from carespine.llm.surrogates import replace_entities
from carespine.runtime.scratch import new_scratch_path, temporary_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages."""
    return drop_unidentified(docs, train_identifier(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def disguise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogate values."""
    return replace_entities(docs, surrogate_key(spark))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share; `epoch` indexes the repeats."""
    return mix_sources(docs, Mixture(cycling_weights))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pii", disguise_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to shared scratch space."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with temporary_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
