"""Predict an organization's primary taxonomy from its name tokens using naive Bayes."""

import logging
import math

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.names import tokenize_name
from carespine.plans.model import ProviderModel
from carespine.runtime.scratch import materialize, replace_materialized
from carespine.sources.sinks import write_output

# NPIs that end in these digits are held out to measure accuracy on unseen data.
TEST_DIGITS = ("0", "1")

# A model has one weight per code and hashed token, and is sent to every task. Codes are scored in
# sequential blocks of at most MAX_WEIGHTS weights, which does not affect the predictions.
HASHED_WORDS = 2**14
MAX_WEIGHTS = 2**24
SMOOTHING = 0.3

# Log scores within this rounding tolerance are ties, which go to the earlier block.
_TIE_TOLERANCE = 1e-12

log = logging.getLogger(__name__)


def learned_org_taxonomy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Suggest a taxonomy for every organization; write test accuracy to `org_taxonomy_accuracy`."""
    organizations = ProviderModel(spark, data_dir).organizations("primary_taxonomy")
    suggestions = materialize(suggest_taxonomies(organizations), "taxonomy-suggestions")
    accuracy = suggestions.filter("split = 'test'").selectExpr(
        "count(*) AS test_rows",
        "avg(int(predicted_taxonomy <=> primary_taxonomy)) AS accuracy",
    )
    metrics = write_output(accuracy, out_dir, "org_taxonomy_accuracy").first()
    log.info("taxonomy suggestions: %s", metrics.asDict())
    return suggestions


def suggest_taxonomies(organizations: DataFrame) -> DataFrame:
    """Return each organization's `split`, `predicted_taxonomy` and prediction `confidence`."""
    split = (
        F.when(F.col("primary_taxonomy").isNull(), "unlabelled")
        .when(F.right("npi", F.lit(1)).isin(*TEST_DIGITS), "test")
        .otherwise("train")
    )
    base_columns = ["npi", "primary_taxonomy", "split"]
    tokenized = organizations.withColumns(
        {"split": split, "words": tokenize_name("org_name")}
    )
    examples = materialize(tokenized.select(*base_columns, "words"), "name-words")
    training = examples.filter("split = 'train'")
    class_counts = training.groupBy("primary_taxonomy").count().collect()
    if not class_counts:
        return examples.selectExpr(
            *base_columns,
            "string(NULL) AS predicted_taxonomy",
            "double(NULL) AS confidence"
        )

    class_counts.sort(key=lambda row: (-row["count"], row.primary_taxonomy))
    block_size = MAX_WEIGHTS // HASHED_WORDS
    scored = _score_block(examples, training, dict(class_counts[:block_size]), "best")
    for start in range(block_size, len(class_counts), block_size):
        with_candidate = _score_block(
            scored, training, dict(class_counts[start : start + block_size]), "rival"
        )
        best, candidate = F.col("best"), F.col("rival")
        code = F.when(
            candidate.score > best.score + _TIE_TOLERANCE, candidate.code
        ).otherwise(best.code)
        max_score = F.greatest(best.score, candidate.score)
        mass = best.mass * F.exp(best.score - max_score) + candidate.mass * F.exp(
            candidate.score - max_score
        )
        merged = F.struct(
            code.alias("code"), max_score.alias("score"), mass.alias("mass")
        )
        scored = replace_materialized(
            scored,
            with_candidate.select(*base_columns, "words", merged.alias("best")),
            "best-codes",
        )
    return scored.selectExpr(
        *base_columns, "best.code AS predicted_taxonomy", "1 / best.mass AS confidence"
    )


def _score_block(
    examples: DataFrame,
    training: DataFrame,
    class_counts: dict[str, int],
    output_column: str,
) -> DataFrame:
    """Add a struct for the top-scoring code in `class_counts` (training row counts by code).

    The struct holds that `code`, its log `score` (comparable across blocks), and the block's total
    probability `mass` divided by that code's probability.
    """
    codes = list(class_counts)
    hasher = HashingTF(
        numFeatures=HASHED_WORDS, binary=True, inputCol="words", outputCol="hashes"
    )
    encoder = StringIndexerModel.from_labels(codes, "primary_taxonomy", "label")
    decoder = IndexToString(inputCol="prediction", outputCol="code", labels=codes)
    block_training = encoder.transform(
        training.filter(F.col("primary_taxonomy").isin(codes))
    )
    naive_bayes = NaiveBayes(smoothing=SMOOTHING, featuresCol="hashes")
    scored = naive_bayes.fit(hasher.transform(block_training)).transform(
        hasher.transform(examples)
    )
    # Undo the per-block normalization of class priors so that scores are comparable across blocks.
    log_normalizer = math.log(sum(class_counts.values()) + SMOOTHING * len(codes))
    score = F.array_max(vector_to_array(F.col("rawPrediction"))) + log_normalizer
    mass = 1 / F.array_max(vector_to_array(F.col("probability")))
    best = F.struct("code", score.alias("score"), mass.alias("mass"))
    return decoder.transform(scored).select(
        *examples.columns, best.alias(output_column)
    )
