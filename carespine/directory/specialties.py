"""Geographic distribution and co-occurrence of provider specialties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.fields import blank_to_null, is_non_empty, is_individual
from carespine.operators.dedup import top_n_per_key
from carespine.operators.joins import salted_join
from carespine.operators.skew import find_skewed_keys
from carespine.plans.model import ProviderModel
from carespine.plans.tables import bridge_npi_taxonomy
from carespine.runtime.scratch import materialize
from carespine.sources.tables import read_table

# 2^14 HLL registers give a standard error of about 0.8%; small groups are counted almost exactly.
SKETCH_PRECISION = 14


def top_specialties_by_zip(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Find the most common specialties of the individuals in each ZIP."""
    return leading_specialties(
        ProviderModel(spark, data_dir).providers("primary_taxonomy"), places
    )


def taxonomy_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of provider specialties."""
    return codes_held_together(ProviderModel(spark, data_dir).taxonomies())


def approx_specialty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct provider counts per state and specialty, with subtotals."""
    return estimate_provider_counts(read_table(spark, data_dir, "npi_registry"))


def leading_specialties(providers: DataFrame, places: int = 3) -> DataFrame:
    """Return the top `places` primary taxonomies per ZIP, with their local and national shares."""
    individuals = providers.filter(
        is_individual() & is_non_empty("zip5") & is_non_empty("primary_taxonomy")
    )
    counts = materialize(
        individuals.groupBy("zip5", "primary_taxonomy").agg(
            F.count("*").alias("provider_count")
        ),
        "zip-specialties",
    )
    total = F.sum("provider_count")
    zip_totals = counts.groupBy("zip5").agg(total.alias("in_zip"))
    code_totals = counts.groupBy("primary_taxonomy").agg(total.alias("in_nation"))
    order_by = [F.desc("provider_count"), "primary_taxonomy"]
    top_codes = top_n_per_key(counts, ["zip5"], order_by, places, "place").join(
        zip_totals, "zip5"
    )
    hot_keys = find_skewed_keys(counts, ["primary_taxonomy"])
    return salted_join(
        top_codes, code_totals, ["primary_taxonomy"], heavy=hot_keys
    ).select(
        "zip5",
        "place",
        "primary_taxonomy",
        "provider_count",
        (F.col("provider_count") / F.col("in_zip")).alias("zip_share"),
        (F.col("in_nation") / counts.agg(total).scalar()).alias("national_share"),
    )


def codes_held_together(taxonomies: DataFrame) -> DataFrame:
    """Return the joint and per-code NPI counts and the lift for each co-occurring code pair.

    Codes are first collected into one set per NPI, bounded in size by the taxonomy code list.
    Identical sets are then counted, so each distinct set is exploded into pairs only once.
    """
    code_sets = (
        taxonomies.groupBy("npi")
        .agg(F.sort_array(F.collect_set("taxonomy_code")).alias("codes"))
        .groupBy("codes")
        .agg(F.count("*").alias("holders"))
    )
    code_sets = materialize(code_sets, "code-sets")
    npi_count = F.sum("holders")
    exploded = code_sets.select("*", F.posexplode("codes").alias("index", "code_a"))
    code_totals = exploded.groupBy("code_a").agg(npi_count)
    pairs = (
        exploded.withColumn(
            "code_b", F.expr("explode(slice(codes, index + 2, size(codes)))")
        )
        .groupBy("code_a", "code_b")
        .agg(npi_count.alias("npi_count"))
    )
    lift_numerator = (
        F.col("npi_count").cast("double") * code_sets.agg(npi_count).scalar()
    )
    lift = lift_numerator / (F.col("count_a").cast("double") * F.col("count_b"))
    return (
        pairs.join(code_totals.toDF("code_a", "count_a"), "code_a")
        .join(code_totals.toDF("code_b", "count_b"), "code_b")
        .select(
            "code_a", "code_b", "npi_count", "count_a", "count_b", lift.alias("lift")
        )
    )


def estimate_provider_counts(registry: DataFrame) -> DataFrame:
    """Return `npi_estimate` by state and code, by state, by code and overall.

    All taxonomy slots are counted. HyperLogLog sketches are built once at the finest grain and
    unioned to compute the subtotals.
    """
    sketches = (
        bridge_npi_taxonomy(registry, "state")
        .groupBy(blank_to_null("state"), "taxonomy_code")
        .agg(F.hll_sketch_agg(F.xxhash64("npi"), SKETCH_PRECISION).alias("sketch"))
    )
    grains = F.lit(["state_code", "state", "code", "total"])
    return (
        sketches.cube("state", "taxonomy_code")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("npi_estimate"),
        )
        .select("grain", "state", "taxonomy_code", "npi_estimate")
    )
