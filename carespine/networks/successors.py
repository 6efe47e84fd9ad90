"""A crosswalk from each retired NPI to its final replacement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.operators.chains import follow_pointers
from carespine.operators.joins import salted_join
from carespine.sources.tables import read_table


def replacement_npi_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each replacement chain in the registry to its final NPI."""
    return resolve_final_successors(read_table(spark, data_dir, "npi_registry"))


def resolve_final_successors(registry: DataFrame) -> DataFrame:
    """Return the `final_npi`, number of `hops` and `status` for each replaced NPI.

    The status is 'resolved' if the registry lists the final NPI, 'unlisted' if it does not, and
    'cycle' if the chain never terminates. If an NPI has several replacements, the lowest is used.
    """
    replaced = registry.filter("replacement_npi <> ''")
    successors = follow_pointers(replaced.groupBy("npi").agg(F.min("replacement_npi")))
    # Hint a sort-merge join: Spark's file-based estimate for one column is too low to rule out a broadcast.
    listed = (
        registry.selectExpr("npi AS final_npi", "true AS listed")
        .distinct()
        .hint("merge")
    )
    status = (
        F.when(F.col("final_npi").isNull(), "cycle")
        .when(F.col("listed"), "resolved")
        .otherwise("unlisted")
    )
    return salted_join(
        successors.toDF("npi", "final_npi", "hops"), listed, ["final_npi"], "left"
    ).select("npi", "final_npi", F.col("hops").cast("int"), status.alias("status"))
