"""Profiling of the matcher's inputs: name keys, word frequencies and ZIP block sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.fields import blank_to_null, is_organization
from carespine.functions.names import match_name, name_key, tokenize_name
from carespine.plans.model import ProviderModel
from carespine.runtime.scratch import materialize


def match_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized and token-sorted names, for matching against other datasets."""
    model = ProviderModel(spark, data_dir)
    return build_name_keys(model.organizations("org_name"), model.facilities())


def noise_word_candidates(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Find words frequent enough in names to be candidates for the noise word list."""
    model = ProviderModel(spark, data_dir)
    return find_common_words(model.organizations(), model.facilities(), one_in)


def zip_block_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers, facilities and candidate pairs per ZIP, to expose oversized blocks."""
    model = ProviderModel(spark, data_dir)
    return compute_block_sizes(model.providers("zip5"), model.facilities())


def build_name_keys(organizations: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return the raw name, `match_name` and `sort_key` of each organization and facility."""
    return _union_name_records(organizations, facilities).select(
        "side",
        "record_id",
        "raw_name",
        match_name("raw_name").alias("match_name"),
        name_key("raw_name").alias("sort_key"),
    )


def find_common_words(
    organizations: DataFrame, facilities: DataFrame, one_in: int = 200
) -> DataFrame:
    """Return frequency statistics for words that occur in at least 1/`one_in` of non-empty names."""
    words = F.array_distinct(tokenize_name("raw_name")).alias("words")
    records = _union_name_records(organizations, facilities, "zip5")
    names = materialize(
        records.select("side", blank_to_null("zip5"), words), "name-words"
    )
    names = names.filter(F.size("words") > 0)
    name_count = names.count()
    document_frequency = F.col("org_count") + F.col("facility_count")
    return (
        names.withColumn("word", F.explode("words"))
        .groupBy("word")
        .agg(
            F.count_if(F.col("side") == "organization").alias("org_count"),
            F.count_if(F.col("side") == "facility").alias("facility_count"),
            (F.count("*") / name_count).alias("name_share"),
            F.count_distinct("zip5").alias("zip_count"),
        )
        .filter(document_frequency * one_in >= name_count)
    )


def compute_block_sizes(providers: DataFrame, facilities: DataFrame) -> DataFrame:
    """Count records per ZIP and derive the number of candidate pairs by multiplying the counts."""
    provider_counts = providers.groupBy("zip5").agg(
        F.count("*").alias("provider_count"),
        F.count_if(is_organization()).alias("org_count"),
        F.count_if(is_organization() & (F.size(tokenize_name("org_name")) > 0)).alias(
            "named_orgs"
        ),
    )
    facility_counts = facilities.groupBy("zip5").agg(
        F.count("*").alias("facility_count"),
        F.count_if(F.size(tokenize_name("name")) > 0).alias("named_facilities"),
    )
    blocks = (
        provider_counts.join(facility_counts, "zip5", "full")
        .fillna(0)
        .withColumn("pair_count", F.col("named_orgs") * F.col("named_facilities"))
        .drop("named_orgs", "named_facilities")
    )
    blocks = materialize(blocks, "zip-blocks")
    pair_share = F.try_divide(
        F.col("pair_count"), blocks.agg(F.sum("pair_count")).scalar()
    )
    return blocks.withColumn("pair_share", F.coalesce(pair_share, F.lit(0.0)))


def _union_name_records(
    organizations: DataFrame, facilities: DataFrame, *shared_cols: str
) -> DataFrame:
    return (
        organizations.select(F.lit("organization"), "npi", "org_name", *shared_cols)
        .union(facilities.select(F.lit("facility"), "ccn", "name", *shared_cols))
        .toDF("side", "record_id", "raw_name", *shared_cols)
    )
