"""Jobs that run the corpus operators on a data directory of `<table>.parquet` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.llm.chats import format_chats
from carespine.llm.decontamination import find_benchmark_overlaps
from carespine.llm.language_id import identify_languages, train_identifier
from carespine.llm.licence_templates import BASE_TEMPLATES
from carespine.llm.licences import scan_licences
from carespine.llm.lm_scoring import score_documents, train_language_model
from carespine.llm.main_text import extract_main_text
from carespine.llm.mixing import Mixture, plan_mixture
from carespine.llm.near_duplicates import find_near_duplicate_groups
from carespine.llm.neighbours import build_index, search_index
from carespine.llm.shingles import SimilarityConfig
from carespine.llm.surrogates import replace_entities
from carespine.operators.sequence import with_sequence_columns
from carespine.sources.tables import table_path

# Spark config key for the pseudonymization secret. The default is public: use it for trials only.
SURROGATE_SECRET = "spark.carespine.surrogateSecret"
TRIAL_SECRET = "trial"

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: documents, benchmark, embeddings, pages or conversations.

    Also caps the session's Arrow batches at 16 MB unless a limit is already set, because a task
    holds several copies of each batch and Spark's default batches of full texts are large.
    """
    if not spark.conf.get(ARROW_BATCH_BYTES, None):
        spark.conf.set(ARROW_BATCH_BYTES, str(16 << 20))
    return spark.read.parquet(table_path(data_dir, table_name))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on the corpus, holding out a seventh."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on labelled documents with a fifth held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = identify_languages(docs, train_identifier(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, *predictions.columns[1:])


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), count=20
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page as a single line."""
    texts = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), separator=" "
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(*texts.columns[:3], n_chars, *texts.columns[3:])


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with surrogate values."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return replace_entities(docs, surrogate_key(spark), with_count=True)


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and locate matches of the three most common templates."""
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_TEMPLATES)
    )
    scans = scan_licences(read_corpus_table(spark, data_dir, "documents")).withColumn(
        "base", base_matches
    )

    def format_labels(labels_column: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels_column)), ",")

    return scans.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations for training, dropping those that are a prefix of a longer one."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, percent=85)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and summarise the matching benchmark items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    overlaps = find_benchmark_overlaps(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mixture the size of the corpus."""
    plan = plan_mixture(
        read_corpus_table(spark, data_dir, "documents"), Mixture(cycling_weights)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, falling back to the public trial secret."""
    return spark.conf.get(SURROGATE_SECRET, TRIAL_SECRET)


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, 2, ... to the sources, ordered by name with nulls last."""
    single_group = sources.withColumn("corpus", F.lit(0))
    ordered = with_sequence_columns(
        single_group, ["corpus"], [F.asc_nulls_last("source")]
    )
    return ordered.select(
        *sources.columns, ((F.col("position") - 1) % 3 + 1).alias("weight")
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Flag documents in the holdout fold. Documents with a null doc_id are never held out."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string")) % num_folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")
