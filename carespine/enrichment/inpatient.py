"""Hospital discharges and payments, mapped from facility numbers (CCNs) to NPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.operators.joins import salted_join
from carespine.operators.skew import find_skewed_keys
from carespine.plans.model import ProviderModel


def inpatient_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute yearly hospital utilization to each facility's linked organization."""
    model = ProviderModel(spark, data_dir)
    return summarize_hospital_utilization(
        model.source("inpatient_services"), model.stored_facility_links()
    )


def summarize_hospital_utilization(services: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate facility and DRG counts, discharges, payments and the top DRG by NPI and year.

    Unlinked facilities are grouped under a null NPI, so yearly totals are preserved.
    """
    ccn_to_npi = links.select("ccn", "npi")
    hot_keys = find_skewed_keys(services, ["ccn"])
    linked = salted_join(
        services.distinct(), ccn_to_npi, ["ccn"], "left", heavy=hot_keys
    )
    # Null struct fields compare as equal, so this join key keeps unlinked rows in the join below.
    linked = linked.withColumn("owner_year", F.struct("npi", "data_year"))
    facilities = linked.groupBy("owner_year").agg(
        F.count_distinct("ccn").alias("facility_count")
    )
    utilization = (
        linked.groupBy("owner_year", "drg_code")
        .agg(
            F.expr("coalesce(sum(discharges), 0) AS cases"),
            F.expr("coalesce(sum(discharges * avg_payment), 0) AS payment"),
        )
        .groupBy("owner_year")
        .agg(
            F.count("*").alias("drg_count"),
            F.sum("cases").alias("discharges"),
            F.sum("payment").cast("decimal(28,2)").alias("total_payment"),
            F.min_by("drg_code", F.struct(-F.col("cases"), "drg_code")).alias(
                "top_drg"
            ),
        )
    )
    joined = facilities.join(utilization, "owner_year")
    return joined.select("owner_year.*", *joined.columns[1:])
