"""A classifier for facility links, trained on manual labels.

The fixed threshold compares only names. The classifier also uses the address and the combination
of facility category and organization taxonomy, so it can match trade names and distinguish
unrelated organizations with the same name.
"""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.fields import address_key, null_to_empty, place_key
from carespine.functions.names import name_key, tokenize_name
from carespine.functions.similarity import name_similarity
from carespine.matching.labels import build_labelled_pairs, join_pair_records
from carespine.plans.bridge import DEFAULT_THRESHOLD, bridge_ccn_npi
from carespine.plans.model import ProviderModel
from carespine.plans.tables import filter_organizations
from carespine.runtime.files import join_path
from carespine.runtime.scratch import materialize, materialize_all
from carespine.runtime.threads import run_in_parallel
from carespine.sources.sinks import (
    resolve_output_folder,
    require_safe_to_overwrite,
    write_output,
)

TEST_FROM = "2026-10-01T00:00:00Z"

# Features that measure agreement between two records, each ranging from 0 to 1.
AGREEMENT_FEATURES = (
    "name_score name_passes shared_words first_word street_score same_street same_number "
    "same_zip same_city name_and_number name_and_zip"
).split()

# Large enough to hash the agreement features and category/taxonomy pairs with few collisions.
HASHED_FEATURES = 4096

log = logging.getLogger(__name__)


def learned_link_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: str = TEST_FROM,
) -> DataFrame:
    """Train on the pairs last labelled before `test_from`, and score all labelled pairs.

    The model is saved as `link_classifier`, for use with `score_pairs`. Test set accuracy for both
    the model and the fixed-threshold baseline is written to `link_classifier_accuracy`.
    """
    tables, out_dir = ProviderModel(spark, data_dir), resolve_output_folder(
        spark, out_dir
    )
    providers = tables.providers("primary_taxonomy")
    pairs = build_labelled_pairs(
        tables.source("link_reviews"), tables.facilities(), providers
    )
    is_train = F.col("reviewed_at") < F.lit(test_from).cast("timestamp")
    examples = add_pair_features(pairs).select(
        "ccn",
        "npi",
        F.when(is_train, "train").otherwise("test").alias("split"),
        "label",
        *AGREEMENT_FEATURES,
        "kinds",
    )
    examples = materialize(examples, "link-examples")
    model = train_link_model(examples.filter("split = 'train'"))
    scored = _predict(model, examples)
    model_path = require_safe_to_overwrite(
        spark, join_path(out_dir, "link_classifier"), "metadata", "stages"
    )
    run_in_parallel(
        spark,
        lambda: model.write().overwrite().save(model_path),
        lambda: _report_accuracy(scored.filter("split = 'test'"), out_dir),
    )
    return scored.select("ccn", "npi", "split", "label", "probability", "predicted")


def unlabelled_link_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabelled facility links so that low-confidence links can be reviewed first."""
    tables = ProviderModel(spark, data_dir)
    labels = tables.source("link_reviews")
    facilities, providers = materialize_all(
        facilities=tables.facilities(), providers=tables.providers("primary_taxonomy")
    )
    examples = add_pair_features(build_labelled_pairs(labels, facilities, providers))
    model, links = run_in_parallel(
        spark,
        lambda: train_link_model(materialize(examples, "link-examples")),
        lambda: materialize(
            bridge_ccn_npi(facilities, filter_organizations(providers)), "links"
        ),
    )
    unlabelled = join_pair_records(
        links.join(labels, ["ccn", "npi"], "left_anti"), facilities, providers
    )
    return score_pairs(model, unlabelled).select(
        "ccn",
        "facility_name",
        "npi",
        "org_name",
        "match_score",
        "probability",
        "predicted",
    )


def score_pairs(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """Add `probability` and `predicted` to pairs from `matching.labels.join_pair_records`."""
    return _predict(model, add_pair_features(pairs)).select(
        *pairs.columns, "probability", "predicted"
    )


def add_pair_features(pairs: DataFrame) -> DataFrame:
    """Add `AGREEMENT_FEATURES` (0 for missing values) and the category/taxonomy cross `kinds`."""
    compared = pairs.withColumns(
        {
            "words": tokenize_name("name"),
            "org_words": tokenize_name("org_name"),
            "street": address_key("addr"),
            "org_street": address_key("addr1"),
            "names_alike": name_similarity(name_key("name"), name_key("org_name")),
            "streets_alike": name_similarity(address_key("addr"), address_key("addr1")),
        }
    )
    is_name_match = F.col("names_alike") >= DEFAULT_THRESHOLD
    same_zip = _agree(F.col("zip5"), F.col("org_zip5"))
    same_number = _agree(
        *[F.substring_index(column, " ", 1) for column in ("street", "org_street")]
    )
    features = {
        "name_score": F.col("names_alike") / 100,
        "name_passes": is_name_match,
        "shared_words": F.try_divide(
            F.size(F.array_intersect("words", "org_words")),
            F.size(F.array_union("words", "org_words")),
        ),
        "first_word": F.get("words", 0) == F.get("org_words", 0),
        "street_score": F.col("streets_alike") / 100,
        "same_street": _agree(F.col("street"), F.col("org_street")),
        "same_number": same_number,
        "same_zip": same_zip,
        "same_city": place_key("city") == place_key("org_city"),
        "name_and_number": is_name_match & same_number,
        "name_and_zip": is_name_match & same_zip,
    }
    return compared.select(
        *pairs.columns,
        *[
            F.coalesce(features[name].cast("double"), F.lit(0)).alias(name)
            for name in AGREEMENT_FEATURES
        ],
        F.concat_ws(
            "/", null_to_empty("category"), null_to_empty("primary_taxonomy")
        ).alias("kinds"),
    )


def train_link_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the output of `add_pair_features` with a boolean `label`.

    Two synthetic examples act as priors: a match with all agreement features 1 and a non-match with
    all 0. They keep the fit well defined when labels are scarce or all belong to one class.
    """
    priors = examples.sparkSession.range(2, numPartitions=1).select(
        *[
            F.col("id").cast("double").alias(name)
            for name in ["target", *AGREEMENT_FEATURES]
        ],
        F.lit("").alias("kinds"),
    )
    training = examples.select(
        F.col("label").cast("double").alias("target"), *AGREEMENT_FEATURES, "kinds"
    )
    hasher = FeatureHasher(
        inputCols=[*AGREEMENT_FEATURES, "kinds"],
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    )
    regression = LogisticRegression(
        labelCol="target",
        probabilityCol="chances",
        regParam=0.005,
        maxIter=30,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(training.unionByName(priors))


def _predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    # Round for reproducibility: the last digits of a fit depend on task completion order.
    probability = F.round(vector_to_array(F.col("chances"))[1], 6)
    return model.transform(features).select(
        *features.columns,
        probability.alias("probability"),
        (probability >= 0.5).alias("predicted"),
    )


def _report_accuracy(test_predictions: DataFrame, out_dir: str) -> None:
    accuracy = test_predictions.selectExpr(
        "count(*) AS test_pairs",
        "avg(int(predicted = label)) AS model_accuracy",
        "avg(int(boolean(name_passes) = label)) AS threshold_accuracy",
    )
    metrics = write_output(accuracy, out_dir, "link_classifier_accuracy").first()
    log.info("link classifier: %s", metrics.asDict())


def _agree(left: Column, right: Column) -> Column:
    return (left == right) & (left != "")
