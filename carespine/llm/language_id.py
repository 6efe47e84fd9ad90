"""Language identification with one Kneser-Ney character model per language.

Each text is assigned the language whose model gives the lowest cross-entropy (bits per symbol).
It is rejected if that cross-entropy exceeds the language's threshold, which is calibrated on
held-out texts. Prediction is a single scan of the corpus with no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from carespine.llm.arrays import struct_array
from carespine.llm.kneser_ney import (
    CharacterModel,
    NormalizedTexts,
    fit_character_model,
)
from carespine.llm.texts import iter_chunk_slices, make_text_udf
from carespine.operators.joins import lookup_join
from carespine.runtime.scratch import materialize

UNDETERMINED = "und"

# One fold of the sample is held out to calibrate the rejection threshold. Languages with too few
# held-out texts fall back to leave-one-out cross-validation and a variance pooled across languages.
CALIBRATION_FOLDS = 4
MIN_CALIBRATION_TEXTS = 10

# Text length at which sampling noise and topic contribute equally to cross-entropy variance.
NOISY_LENGTH = 200
MIN_SPREAD_BITS = 0.1

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models, each with a baseline cross-entropy and rejection margin."""

    order: int
    models: dict[str, CharacterModel]
    limits: dict[str, tuple[float, float]]

    def predict(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct column of the prediction fields described in `identify_languages`."""
        order, languages = self.order, list(self.models)
        broadcast_models = spark.sparkContext.broadcast(list(self.models.values()))
        limits = np.array([self.limits[lang] for lang in languages])

        def predict_language(texts: pa.Array) -> pa.Array:
            if not languages:
                return _undetermined_predictions(len(texts))
            normalized = NormalizedTexts(texts, order)
            bits = normalized.bits(broadcast_models.value)
            lengths = np.maximum(normalized.lengths, 1)
            best_idx = bits.argmin(axis=1)
            min_bits = bits.min(axis=1)
            baseline, margin = limits[best_idx].T
            predictions = struct_array(
                lang_pred=pa.array(languages).take(best_idx),
                score=1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
                cross_entropy=min_bits / lengths,
                rejected=min_bits / lengths
                > baseline + margin * np.sqrt(1 + NOISY_LENGTH / lengths),
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            return pc.if_else(
                has_letter, predictions, _undetermined_predictions(len(texts))
            )

        return make_text_udf(predict_language, _PREDICTION_SCHEMA)(text)


def train_identifier(
    labelled_df: DataFrame,
    order: int = 4,
    texts_per_language: int = 4_000,
    false_rejections: float = 0.01,
) -> LanguageIdentifier:
    """Fit and calibrate one model per language on `labelled_df` (text, lang).

    Each model is trained on a hash sample of about `texts_per_language` full, deduplicated texts.
    N-grams are not pruned, so the sample size determines how much is collected and broadcast.
    `false_rejections` bounds each language's false rejection rate for any distribution (Cantelli's
    inequality); the actual rate is far lower. For a language with only a few dozen texts, the
    bound holds only if its variance is similar to that of the others. A language with a single
    text accepts little besides that text. Rows with no label or no letters are ignored.
    """
    if order < 2 or not 0 < false_rejections < 1:
        raise ValueError(
            "order must be 2 or more, and false_rejections between 0 and 1"
        )
    sample_df = _sample_texts(labelled_df, texts_per_language)
    counts = _count_ngrams(sample_df, order).toArrow()
    models = _fit_models(counts, "fitting", order)
    uncalibrated = LanguageIdentifier(
        order, models, dict.fromkeys(models, (math.inf, 0.0))
    )
    limits = _calibrate(uncalibrated, sample_df, math.sqrt(1 / false_rejections - 1))
    return LanguageIdentifier(order, _fit_models(counts, "total", order), limits)


def identify_languages(docs_df: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict the language of each row of `docs_df` (doc_id, text) using only its full text.

    Returns doc_id, lang_pred (the most likely language, with ties broken by name), score (its
    posterior probability among the known languages), cross_entropy (bits per symbol) and rejected.
    Null texts and texts without letters are labelled `und`, scored 0 and rejected, as is every
    text if the identifier has no models. Duplicate rows are preserved; other columns are ignored.
    """
    prediction = identifier.predict(docs_df.sparkSession, "text").alias("prediction")
    return docs_df.select("doc_id", prediction).select("doc_id", "prediction.*")


def drop_unidentified(docs_df: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, keeping all input columns."""
    return docs_df.filter(~identifier.predict(docs_df.sparkSession, "text")["rejected"])


def _sample_texts(labelled_df: DataFrame, texts_per_language: int) -> DataFrame:
    valid_df = labelled_df.select(F.col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    valid_df = valid_df.filter(F.col("text").rlike(r"\p{L}"))
    hashes_df = valid_df.select("lang", F.xxhash64("text")).distinct()
    rates_df = hashes_df.groupBy("lang").agg(
        (texts_per_language / F.count("*")).alias("rate")
    )
    hash_fraction = F.pmod(F.xxhash64("text"), 1 << 40) / (1 << 40)
    sample_df = lookup_join(valid_df, materialize(rates_df, "rates"), ["lang"]).filter(
        hash_fraction < F.col("rate")
    )
    sample_df = sample_df.select("lang", "text").distinct()
    is_holdout = F.crc32("text") % CALIBRATION_FOLDS == 0
    return materialize(sample_df.withColumn("calibrating", is_holdout), "sample")


def _count_ngrams(sample_df: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language in the full sample (`total`) and training split (`fitting`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(["lang", "calibrating"])
                .aggregate([("text", "list")])
            )
            for lang, is_holdout, texts in zip(*groups.columns):
                for chunk in iter_chunk_slices(texts.values):
                    for ngrams, counts in NormalizedTexts(
                        texts.values[chunk], order
                    ).count_grams():
                        key_columns = [
                            pa.repeat(key, len(ngrams)) for key in (lang, is_holdout)
                        ]
                        columns = [*key_columns, pa.array(ngrams, pa.string()), counts]
                        yield pa.record_batch(
                            columns, ["lang", "calibrating", "gram", "n"]
                        )

    partial_counts_df = sample_df.mapInArrow(
        count_partition, "lang string, calibrating boolean, gram string, n long"
    )
    train_count = F.when(F.col("calibrating"), 0).otherwise(F.col("n"))
    return partial_counts_df.groupBy("lang", "gram").agg(
        F.sum("n").alias("total"), F.sum(train_count).alias("fitting")
    )


def _fit_models(
    counts: pa.Table, count_col: str, order: int
) -> dict[str, CharacterModel]:
    nonzero_counts = counts.filter(pc.field(count_col) > 0)
    models = {}
    for lang in sorted(nonzero_counts["lang"].unique().to_pylist()):
        lang_counts = nonzero_counts.filter(pc.field("lang") == lang)
        ngrams = np.array(lang_counts["gram"].to_pylist(), f"<U{order}").view(np.uint32)
        models[lang] = fit_character_model(
            ngrams.reshape(-1, order), lang_counts[count_col].to_numpy()
        )
    return models


def _calibrate(
    identifier: LanguageIdentifier, sample_df: DataFrame, num_stddevs: float
) -> dict[str, tuple[float, float]]:
    """Return each language's mean held-out cross-entropy and a margin of `num_stddevs` * stddev."""
    holdout_df = sample_df.filter(
        F.col("calibrating") & F.col("lang").isin(list(identifier.models))
    )
    bits = identifier.predict(sample_df.sparkSession, "text")["cross_entropy"].alias(
        "bits"
    )
    holdout_stats = _moments(
        holdout_df.select("lang", bits, F.length("text").alias("length"))
    )
    common_stats = [row for row in holdout_stats if row.texts >= MIN_CALIBRATION_TEXTS]
    rare_df = sample_df.filter(~F.col("lang").isin([row.lang for row in common_stats]))
    rare_stats = _moments(
        _leave_one_out(rare_df, identifier.order), F.max("entropy").alias("entropy")
    )

    def compute_margin(stats: list[Row]) -> float:
        variances, text_counts = zip(
            *sorted((row.variance, row.texts) for row in stats)
        )
        return num_stddevs * math.sqrt(np.average(variances, weights=text_counts))

    limits = {row.lang: (row.usual, compute_margin([row])) for row in common_stats}
    # Cap a rare language's threshold for long texts at its unigram entropy. Otherwise a label made
    # up of unrelated texts, which cannot predict each other, would accept any input.
    pooled_margin = compute_margin(common_stats or rare_stats) if rare_stats else 0.0
    return limits | {
        row.lang: (min(row.usual, row.entropy - pooled_margin), pooled_margin)
        for row in rare_stats
    }


def _moments(scores_df: DataFrame, *extra_aggs: Column) -> list[Row]:
    """Collect each language's weighted cross-entropy mean (`usual`), variance and text count."""
    bits = F.col("bits")
    weight = 1 / (1 + NOISY_LENGTH / F.col("length"))
    mean = F.sum(weight * bits) / F.sum(weight)
    variance = F.avg(weight * bits * bits) - F.avg(weight) * mean * mean
    moments_df = scores_df.groupBy("lang").agg(
        mean.alias("usual"),
        F.greatest(variance, F.lit(MIN_SPREAD_BITS**2)).alias("variance"),
        F.count(bits).alias("texts"),
        *extra_aggs,
    )
    return moments_df.collect()


def _leave_one_out(sample_df: DataFrame, order: int) -> DataFrame:
    """Compute each text's `length` and leave-one-out cross-entropy (`bits`) within its language.

    If a language has only one text, it is scored in-sample, which biases towards rejection.
    `entropy` is the language's unigram entropy in bits per symbol.
    """

    def score_language(group: pa.Table) -> pa.Table:
        docs = [
            NormalizedTexts(pa.array([text]), order)
            for text in group["text"].to_pylist()
        ]
        doc_counts = [
            tuple(map(np.concatenate, zip(*doc.count_grams()))) for doc in docs
        ]
        ngrams, counts = map(np.concatenate, zip(*doc_counts))
        doc_indices = np.repeat(
            np.arange(len(doc_counts)),
            [len(doc_ngrams) for doc_ngrams, _ in doc_counts],
        )
        ngrams, codes = np.unique(ngrams, return_inverse=True)
        ngrams = ngrams.view(np.uint32).reshape(-1, order)
        bits = []
        for doc_idx, holdout in enumerate(docs):
            train_counts = np.bincount(
                codes, counts * (doc_indices != doc_idx) if len(docs) > 1 else counts
            )
            model = fit_character_model(
                ngrams[train_counts > 0], train_counts[train_counts > 0]
            )
            bits.append(holdout.bits([model])[0, 0] / max(holdout.lengths[0], 1))
        unigram_probs = np.bincount(ngrams[codes, -1], counts) / counts.sum()
        entropy = np.full(
            len(bits),
            -unigram_probs[unigram_probs > 0]
            @ np.log2(unigram_probs[unigram_probs > 0]),
        )
        lengths = pc.utf8_length(group["text"]).cast(pa.int64())
        columns = [group["lang"], pa.array(bits), lengths, entropy]
        return pa.table(columns, ["lang", "bits", "length", "entropy"])

    schema = "lang string, bits double, length long, entropy double"
    return sample_df.groupBy("lang").applyInArrow(score_language, schema)


def _undetermined_predictions(num_rows: int) -> pa.StructArray:
    return struct_array(
        lang_pred=pa.repeat(UNDETERMINED, num_rows),
        score=np.zeros(num_rows),
        cross_entropy=pa.nulls(num_rows, pa.float64()),
        rejected=np.ones(num_rows, bool),
    )
