"""Test that skewed keys are detected and spread over tasks, and size limits never alter results."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carespine.functions.indel import pruned_distance_matrix, distance_matrix
from carespine.learning.group_segments import segment_groups
from carespine.operators.joins import tiled_join
from carespine.operators.overlap import overlapping_sets
from carespine.operators.rollup import attach_rollups
from carespine.operators.skew import find_skewed_keys
from carespine.plans.bridge import get_organization_names
from carespine.plans.model import ProviderModel
from carespine.quality.validation import with_duplicate_counts
from carespine.runtime.files import is_input_smaller_than
from carespine.runtime.scratch import materialize
from tests.support.compare import to_sorted_rows
from tests.support.sessions import FORCE_SPLIT_CONF, configured, measure_max_task_share


@pytest.fixture
def unaided(spark):
    """Lower the split thresholds and disable AQE so Spark's own skew handling does not apply."""
    with configured(spark, FORCE_SPLIT_CONF | {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.fixture
def copies(spark):
    return materialize(
        spark.range(900).selectExpr("IF(id < 800, 'hot', string(id)) npi"), "rows"
    )


def test_detects_skewed_key_in_highly_compressed_input(spark):
    df = spark.range(3_000_000).selectExpr(
        "IF(id % 1000 = 0, string(id), 'hot') AS npi"
    )
    materialized_df = materialize(df, "rows")
    assert is_input_smaller_than(materialized_df, 1 << 20)
    skewed_df = materialized_df.where(
        find_skewed_keys(materialized_df, ["npi"]).contains(["npi"])
    )
    assert to_sorted_rows(skewed_df.distinct()) == [("hot",)]


def test_tiled_join_splits_each_of_many_skewed_keys(spark, unaided):
    skewed_df = spark.range(1_500 * 60).selectExpr("id % 1500 AS key", "id")
    lookup_df = spark.range(1_500).selectExpr("id AS key")
    joined_df = tiled_join(skewed_df, lookup_df, ["key"], 3, F.lit(True))
    partitions_by_key = (
        joined_df.select("key", F.spark_partition_id().alias("task"))
        .toPandas()
        .groupby("key")
    )
    assert partitions_by_key.size().tolist() == [60] * 1_500
    assert partitions_by_key["task"].nunique().min() > 1


def test_attach_rollups_spreads_skewed_npi_across_tasks(spark, unaided, copies):
    rollup_df = spark.sql("SELECT 'hot' AS npi, 'a; b' AS codes")
    joined_df = attach_rollups(copies, [rollup_df], "npi", may_repeat=True)
    assert measure_max_task_share(joined_df) < 0.6
    assert to_sorted_rows(joined_df.groupBy("codes").count()) == [
        ("", 100),
        ("a; b", 800),
    ]


def test_duplicate_count_spreads_skewed_key_across_tasks(unaided, copies):
    counts_df = with_duplicate_counts(copies, "npi")
    assert measure_max_task_share(counts_df) < 0.6
    assert to_sorted_rows(counts_df.groupBy("repeat_count").count()) == [
        (800, 800),
        (None, 100),
    ]


def test_overlapping_sets_spreads_hub_set_across_tasks(spark, unaided):
    small_set_rows = [
        (f"s{n}", member) for n in range(200) for member in (f"m{n}", "common")
    ]
    hub_rows = [
        ("hub", member)
        for member in {member for _, member in small_set_rows} | {"commonest"}
    ]
    singleton_rows = [(f"t{n}", "commonest") for n in range(300)]
    pairs_df = overlapping_sets(
        spark.createDataFrame(small_set_rows + hub_rows + singleton_rows)
    )
    assert measure_max_task_share(pairs_df) < 0.6
    assert to_sorted_rows(pairs_df) == sorted(("hub", f"s{n}", 2) for n in range(200))


def test_segments_cover_all_groups_with_high_cardinality_codes(spark):
    codes_expr = "transform(sequence(0, 49), n -> struct(string(id * 50 + n), 1L))"
    mixes_df = spark.range(500).selectExpr(
        "string(id) AS bill_npi",
        "50L AS member_count",
        f"map_from_entries({codes_expr}) AS mix",
    )
    assignments_df, shares_df = segment_groups(mixes_df)
    assert assignments_df.select("bill_npi").distinct().count() == 500
    assert shares_df.select("taxonomy_code").distinct().count() == 25_000


@pytest.mark.parametrize("places, lowest_score", [(1, 0), (2, 75)])
def test_prunes_most_candidate_pairs_in_skewed_zip(
    spark, samples, places, lowest_score
):
    names_df = get_organization_names(
        ProviderModel(spark, str(samples / "sf0.1")).organizations()
    )
    names_df = names_df.where("right_key <> ''").toPandas()
    right_names = np.sort(
        names_df[names_df.zip5 == names_df.zip5.mode()[0]].right_key.to_numpy()
    )
    # Generate facility names by dropping about 20% of the characters from organization names.
    rand = random.Random(0).random
    noisy_names = [
        "X" + "".join(c for c in name if rand() > 0.2) for name in right_names[::10]
    ]
    left_names = np.array(noisy_names, object)

    pruned_distances = pruned_distance_matrix(
        left_names, right_names, places, lowest_score
    )
    exact_distances = distance_matrix(left_names, right_names)
    assert len(right_names) > 1_000 and (pruned_distances >= 0).mean() < 0.2
    assert (
        pruned_distances[pruned_distances >= 0]
        == exact_distances[pruned_distances >= 0]
    ).all()
    normalized_distances = exact_distances / np.add.outer(
        [*map(len, left_names)], [*map(len, right_names)]
    )
    cutoff = np.minimum(
        np.sort(normalized_distances)[:, places - 1, None], 1 - lowest_score / 100
    )
    assert (pruned_distances[normalized_distances <= cutoff] >= 0).all()
