"""Run successive builds and refreshes on one output directory and report each stage's changes."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.plans.build import TABLES, run_build
from carespine.plans.inputs import PARQUET_BUILD, SourcePaths
from carespine.refresh.master import refresh_published
from carespine.runtime.scratch import materialize
from carespine.runtime.threads import parallel_map
from carespine.sources.published import read_published
from carespine.sources.sinks import resolve_output_folder


def run_releases(
    spark: SparkSession,
    stages: Iterable[SourcePaths | DataFrame],
    out_dir: str | None = None,
) -> DataFrame:
    """Run each stage on `out_dir`: a monthly build (`SourcePaths`) or an update batch (DataFrame).

    Returns one row per `stage` (1-based) and `table_name`, with the published `row_count` and the
    `added_rows` and `removed_rows` since the previous stage. A changed row counts as both.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    digests = []
    for stage in stages:
        if isinstance(stage, SourcePaths):
            run_build(spark, stage, out_dir, PARQUET_BUILD)
        else:
            refresh_published(spark, out_dir, stage)
        digests.append(_compute_row_digests(spark, out_dir))
    return _diff_stages(digests)


def _compute_row_digests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Materialize a 16-byte hash of each published row for use after the tables are replaced."""
    digest = F.substring(F.unhex(F.sha2(F.to_json(F.struct("*")), 256)), 1, 16).alias(
        "digest"
    )

    def hash_rows(name: str) -> DataFrame:
        table_index = F.lit(TABLES.index(name)).alias("table")
        return read_published(spark, out_dir, name).select(table_index, digest)

    return materialize(
        reduce(DataFrame.union, parallel_map(spark, hash_rows, TABLES)), "digests"
    )


def _diff_stages(stages: Sequence[DataFrame]) -> DataFrame:
    """Compare row digests between consecutive stages, shuffling each digest only once."""
    stage_ids = range(1, len(stages) + 1)
    tables = stages[0].sparkSession.range(len(TABLES))
    placeholders = tables.selectExpr(
        "int(id) AS table", "binary(NULL) AS digest", "0 AS stage"
    )
    tagged_dfs = [
        df.withColumn("stage", F.lit(stage_id))
        for stage_id, df in zip(stage_ids, stages)
    ]
    counts = F.array(
        F.lit(0), *[F.count_if(F.col("stage") == stage_id) for stage_id in stage_ids]
    )
    digest_counts = reduce(DataFrame.union, tagged_dfs, placeholders).groupBy(
        "table", "digest"
    )
    digest_counts = digest_counts.agg(counts.alias("copies"))
    current_count = "copies[stage]"
    delta = "(copies[stage] - copies[stage - 1])"
    return (
        digest_counts.withColumn("stage", F.explode(F.lit(list(stage_ids))))
        .groupBy("stage", F.lit(list(TABLES))[F.col("table")].alias("table_name"))
        .agg(
            F.expr(f"sum({current_count}) AS row_count"),
            F.expr(f"sum(greatest({delta}, 0)) AS added_rows"),
            F.expr(f"sum(greatest(-{delta}, 0)) AS removed_rows"),
        )
    )
