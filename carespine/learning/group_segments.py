"""Cluster billing organizations into peer groups using k-means on their members' specialty mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carespine.operators.joins import salted_join
from carespine.operators.sequence import with_sequence_columns
from carespine.plans.model import ProviderModel
from carespine.runtime.scratch import materialize, new_scratch_path
from carespine.sources.sinks import write_output

SEGMENTS = 12
MIN_MEMBERS = 5

# A squared distance to the centroid below this is rounding error and is treated as zero.
_ROUNDING_TOLERANCE = 1e-14


def learned_billing_group_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Assign billing groups to segments and write the segment centroids to `segment_shares`."""
    model = ProviderModel(spark, data_dir)
    mixes = specialty_mixes(
        model.stored_billing_links(), model.providers("primary_taxonomy")
    )
    assignments, centroids = segment_groups(
        materialize(mixes, "specialty-mixes"), segments
    )
    write_output(centroids, out_dir, "segment_shares")
    return assignments


def specialty_mixes(links: DataFrame, providers: DataFrame) -> DataFrame:
    """Return each group's `member_count` and `mix`, a map of taxonomy code to member count.

    Only members with a taxonomy are counted. Groups with fewer than `MIN_MEMBERS` are dropped.
    """
    taxonomies = providers.selectExpr("npi AS ind_npi", "primary_taxonomy AS code")
    return (
        salted_join(links, taxonomies.filter("code IS NOT NULL"), ["ind_npi"])
        .groupBy("bill_npi", "code")
        .count()
        .groupBy("bill_npi")
        .agg(
            F.sum("count").alias("member_count"),
            F.map_from_entries(F.collect_list(F.struct("code", "count"))).alias("mix"),
        )
        .filter(F.col("member_count") >= MIN_MEMBERS)
    )


def segment_groups(
    mixes: DataFrame, segments: int = SEGMENTS
) -> tuple[DataFrame, DataFrame]:
    """Return each group's `segment` and centroid `distance`, and each segment's mean code shares.

    Vectors are sparse, so compute and storage scale with codes per group, not total distinct codes.
    """
    shares = mixes.select(
        "bill_npi", "member_count", F.explode("mix").alias("code", "members")
    )
    shares = shares.withColumn("share", F.col("members") / F.col("member_count"))
    clustered = _cluster(_sparse_vectors(shares), segments).select(
        "bill_npi", "segment"
    )
    clustered = materialize(clustered, "segments")
    shares = shares.join(clustered, "bill_npi")

    # `sizes` and `squared_norms` have one row per segment, so they are safe to broadcast.
    sizes = F.broadcast(clustered.groupBy("segment").agg(F.count("*").alias("groups")))
    totals = shares.groupBy("segment", "code").agg(F.sum("share").alias("total"))
    centroids = totals.join(sizes, "segment").selectExpr(
        "segment", "code", "total / groups AS mean"
    )
    centroids = materialize(centroids, "segment-means")
    squared_norms = F.broadcast(
        centroids.groupBy("segment").agg(F.expr("sum(mean * mean) AS norm"))
    )

    # A code absent from a group contributes its squared mean, which `norm` already includes.
    squared_dist = F.col("norm") + F.col("own_part")
    assignments = (
        salted_join(shares, centroids, ["segment", "code"])
        .groupBy("bill_npi", "member_count", "segment")
        .agg(F.expr("sum(share * (share - 2 * mean)) AS own_part"))
        .join(squared_norms, "segment")
        .withColumn(
            "distance",
            F.when(squared_dist > _ROUNDING_TOLERANCE, F.sqrt(squared_dist)).otherwise(
                0.0
            ),
        )
        .select("bill_npi", "member_count", "segment", "distance")
    )
    return assignments, centroids.toDF("segment", "taxonomy_code", "mean_share")


def _sparse_vectors(shares: DataFrame) -> DataFrame:
    """Materialize each group's shares as a sparse `features` vector.

    No SQL function builds a sparse vector, so its struct is written out and read as `VectorUDT`.
    """
    spark = shares.sparkSession
    codes = shares.select(F.lit(0).alias("all"), "code").distinct()
    codes = materialize(
        with_sequence_columns(codes, ["all"], ["code"]).drop("all"), "codes"
    )
    entry = F.struct((F.col("position") - 1).cast("int").alias("index"), "share")
    entries = salted_join(shares, codes, ["code"]).groupBy("bill_npi")
    entries = entries.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    vector_struct = F.struct(
        F.lit(0), F.lit(codes.count()), "entries.index", "entries.share"
    )
    features = vector_struct.cast(VectorUDT.sqlType().toNullable()).alias("features")
    scratch_path = new_scratch_path(spark, "mix-vectors")
    entries.select("bill_npi", features).write.parquet(scratch_path)
    schema = StructType().add("bill_npi", "string").add("features", VectorUDT())
    return spark.read.schema(schema).parquet(scratch_path)


def _cluster(vectors: DataFrame, segments: int) -> DataFrame:
    if vectors.isEmpty():
        return vectors.withColumn("segment", F.lit(0))
    # The block solver fails when there are fewer distinct vectors than segments.
    k_means = KMeans(
        k=segments,
        predictionCol="segment",
        solver="row",
        seed=0,
        initSteps=3,
        maxIter=50,
    )
    return k_means.fit(vectors).transform(vectors)
