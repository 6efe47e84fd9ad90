"""Test approximate and machine learning jobs against error bounds and held-out accuracy."""

import shutil
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from carespine.billing.groups import approx_group_size_quantiles
from carespine.directory.specialties import approx_specialty_counts
from carespine.learning import org_taxonomy
from carespine.learning.group_segments import (
    learned_billing_group_segments,
    segment_groups,
)
from carespine.learning.link_classifier import (
    learned_link_classifier,
    score_pairs,
    unlabelled_link_scores,
)
from carespine.learning.org_taxonomy import learned_org_taxonomy
from carespine.matching.labels import join_pair_records
from carespine.networks.billing import billing_network_communities, billing_network_rank
from carespine.plans.model import ProviderModel
from carespine.sources.sinks import read_output
from tests.support import brute
from tests.support.compare import to_sorted_rows, run_sql
from tests.support.sessions import configured


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def copy_data_replacing_table(data_dir, target_dir, table_name, sql):
    shutil.copytree(
        data_dir, target_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    pq.write_table(run_sql(data_dir, sql), target_dir / f"{table_name}.parquet")
    return str(target_dir)


def test_approx_specialty_counts_are_within_tolerance(spark, data_dir):
    exact_counts = to_sorted_rows(run_sql(data_dir, "FROM {exact_specialty_counts}"))
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact_counts
    ]
    assert to_sorted_rows(approx_specialty_counts(spark, data_dir)) == expected


def test_group_size_quantiles_have_bounded_rank_error(spark, data_dir):
    sizes_by_state = defaultdict(list)
    for state, size in to_sorted_rows(run_sql(data_dir, "FROM {group_sizes_by_state}")):
        sizes_by_state[state].append(size)
    rows = approx_group_size_quantiles(spark, data_dir).collect()
    assert Counter(row.state for row in rows) == Counter(sizes_by_state.keys())
    for row in rows:
        exact_sizes = np.array(sizes_by_state[row.state])
        assert (row.group_count, row.max_size) == (len(exact_sizes), exact_sizes.max())
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert value in exact_sizes
            assert (exact_sizes < value).mean() <= quantile + 0.01
            assert (exact_sizes <= value).mean() >= quantile - 0.01


def test_centrality_is_within_one_percent(spark, data_dir):
    exact_ranks = brute.pagerank(
        to_sorted_rows(run_sql(data_dir, "FROM {billing_neighbours}"))
    )
    ranks = to_sorted_rows(
        billing_network_rank(spark, data_dir).select("npi", "centrality")
    )
    assert ranks == [
        (npi, pytest.approx(exact_ranks[npi], rel=0.01)) for npi in sorted(exact_ranks)
    ]


def test_communities_are_modular_deterministic_and_within_components(spark, sample_dir):
    edges = to_sorted_rows(run_sql(sample_dir, "FROM {billing_neighbours}"))
    rows = to_sorted_rows(billing_network_communities(spark, sample_dir))
    communities = brute.group_nodes_by_label((npi, label) for npi, _, label, _ in rows)
    components = brute.components(edges)
    adjacency = brute.build_adjacency(edges)

    assert brute.modularity(edges, communities) >= 0.85
    assert all(
        any(community <= component for component in components)
        for community in communities
    )
    expected = [(n, len(adjacency[n]), min(c), len(c)) for c in communities for n in c]
    assert rows == sorted(expected) and len(rows) == len(adjacency)
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert to_sorted_rows(billing_network_communities(spark, sample_dir)) == rows


def test_link_classifier_beats_threshold_baseline_and_can_be_reloaded(
    spark, samples, tmp_path
):
    data_dir = str(samples / "sf0.1")
    scored_df = learned_link_classifier(spark, data_dir, str(tmp_path))
    labelled_pairs = run_sql(
        data_dir,
        """SELECT ccn, npi, if(reviewed_at < '2026-10-01 00:00:00+00', 'train', 'test'), label,
                  (match_score >= 88) IS TRUE = label
           FROM {labelled_pairs}""",
    )
    rows = to_sorted_rows(scored_df)
    expected = to_sorted_rows(labelled_pairs)
    assert [row[:4] for row in rows] == [row[:4] for row in expected]
    accuracy = np.mean([row[3] == row[5] for row in rows if row[2] == "test"])
    baseline = np.mean([row[4] for row in expected if row[2] == "test"])
    assert accuracy > baseline

    report = read_output(spark, str(tmp_path), "link_classifier_accuracy").first()
    assert (report.model_accuracy, report.threshold_accuracy) == pytest.approx(
        (accuracy, baseline)
    )

    provider_model = ProviderModel(spark, data_dir)
    pairs_df = join_pair_records(
        scored_df.select("ccn", "npi"),
        provider_model.facilities(),
        provider_model.providers(),
    )
    rescored_df = score_pairs(
        PipelineModel.load(str(tmp_path / "link_classifier")), pairs_df
    )
    columns = ["ccn", "npi", "probability"]
    assert to_sorted_rows(rescored_df.select(columns)) == to_sorted_rows(
        scored_df.select(columns)
    )


def test_held_out_labels_do_not_leak_into_link_classifier(spark, awkward_dir, tmp_path):
    flipped_dir = copy_data_replacing_table(
        awkward_dir,
        tmp_path / "flipped",
        "link_reviews",
        """SELECT * REPLACE (is_match <> (reviewed_at >= '2026-10-01 00:00:00+00') AS is_match)
           FROM link_reviews""",
    )
    original, flipped = [
        to_sorted_rows(learned_link_classifier(spark, d))
        for d in (awkward_dir, flipped_dir)
    ]
    assert [row[3] for row in original] != [row[3] for row in flipped]
    assert [row[4] for row in original] == [row[4] for row in flipped]
    assert all(
        0 <= prob <= 1 and predicted == (prob >= 0.5)
        for *_, prob, predicted in original
    )


def test_all_unlabelled_links_are_scored(spark, sample_dir):
    unlabelled_sql = (
        "SELECT ccn, npi FROM {bridge_ccn_npi} ANTI JOIN link_reviews USING (ccn, npi)"
    )
    scores = unlabelled_link_scores(spark, sample_dir).toArrow()
    assert to_sorted_rows(scores.select(["ccn", "npi"])) == to_sorted_rows(
        run_sql(sample_dir, unlabelled_sql)
    )
    assert np.mean(scores["predicted"].to_pylist()) > 0.7


def test_taxonomy_predictions_beat_majority_class_baseline(spark, sample_dir, tmp_path):
    rows = learned_org_taxonomy(spark, sample_dir, str(tmp_path)).collect()
    train_counts = Counter(row.primary_taxonomy for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = np.mean(
        [row.predicted_taxonomy == row.primary_taxonomy for row in test_rows]
    )
    baseline = np.mean(
        [
            row.primary_taxonomy == max(train_counts, key=train_counts.get)
            for row in test_rows
        ]
    )
    assert accuracy >= baseline + 0.4
    assert all(
        row.predicted_taxonomy in train_counts and 0 <= row.confidence <= 1
        for row in rows
    )
    report = read_output(spark, str(tmp_path), "org_taxonomy_accuracy").first()
    assert (report.test_rows, report.accuracy) == (
        len(test_rows),
        pytest.approx(accuracy),
    )


def test_taxonomy_predictions_ignore_name_case_and_held_out_labels(
    spark, awkward_dir, tmp_path
):
    deduplicated_sql = "SELECT DISTINCT ON (npi) * FROM npi_registry ORDER BY ALL"
    altered_sql = f"""SELECT * REPLACE (lower(org_name) AS org_name,
                      if(npi[-1] IN ('0', '1'), 'X', taxonomy_code_1) AS taxonomy_code_1)
                  FROM ({deduplicated_sql})"""
    original_df, altered_df = [
        learned_org_taxonomy(
            spark,
            copy_data_replacing_table(
                awkward_dir, tmp_path / name, "npi_registry", sql
            ),
        ).select("npi", "predicted_taxonomy", "confidence")
        for name, sql in [("plain", deduplicated_sql), ("altered", altered_sql)]
    ]
    assert to_sorted_rows(original_df) == to_sorted_rows(altered_df)


def test_max_weights_does_not_change_taxonomy_predictions(spark, monkeypatch):
    # Synthetic organizations, where each taxonomy code has a unique name token.
    rows = [(str(n), f"WORD{n % 3} PLACE{n % 7}", f"code{n % 3}") for n in range(50)]
    schema = "npi string, org_name string, primary_taxonomy string"
    organizations_df = spark.createDataFrame([*rows, ("99", None, None)], schema)
    single_block_rows = to_sorted_rows(
        org_taxonomy.suggest_taxonomies(organizations_df)
    )
    monkeypatch.setattr(org_taxonomy, "MAX_WEIGHTS", 2 * org_taxonomy.HASHED_WORDS)
    multi_block_rows = to_sorted_rows(org_taxonomy.suggest_taxonomies(organizations_df))
    assert multi_block_rows == [
        (*row[:-1], pytest.approx(row[-1])) for row in single_block_rows
    ]


def test_segments_are_compact_and_converged(spark, sample_dir, tmp_path):
    shares = run_sql(sample_dir, "FROM {specialty_shares}").to_pandas()
    vectors = shares.pivot(index="bill_npi", columns="code", values="share").fillna(0)
    result = learned_billing_group_segments(spark, sample_dir, str(tmp_path)).toPandas()
    result = result.set_index("bill_npi").sort_index()
    assert result.member_count.equals(shares.groupby("bill_npi").member_count.max())
    assert result.segment.between(0, 11).all()

    centroids = vectors.groupby(result.segment).mean()
    assigned_dist = np.linalg.norm(
        vectors - centroids.loc[result.segment].to_numpy(), axis=1
    )
    nearest_dist = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert result.distance.to_numpy() == pytest.approx(assigned_dist)
    assert np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.95
    assert (assigned_dist**2).sum() <= 0.88 * (
        (vectors - vectors.mean()) ** 2
    ).to_numpy().sum()
    stored_shares = to_sorted_rows(read_output(spark, str(tmp_path), "segment_shares"))
    assert stored_shares == [
        (*key, pytest.approx(share))
        for key, share in centroids.stack().items()
        if share
    ]


@pytest.mark.parametrize("kinds", [1, 3])
def test_fewer_distinct_specialty_mixes_than_segments(spark, kinds):
    specialty_mixes = [
        (f"npi{n}", 6, {"A": 1 + n % kinds, "B": 5 - n % kinds}) for n in range(9)
    ]
    schema = "bill_npi string, member_count bigint, mix map<string, bigint>"
    assignments_df, _ = segment_groups(spark.createDataFrame(specialty_mixes, schema))
    rows = assignments_df.collect()
    assert len({row.segment for row in rows}) == kinds
    assert [row.distance for row in rows] == pytest.approx([0] * 9)


@pytest.mark.parametrize(
    "job",
    [
        approx_specialty_counts,
        approx_group_size_quantiles,
        billing_network_rank,
        billing_network_communities,
        learned_link_classifier,
        learned_org_taxonomy,
        learned_billing_group_segments,
    ],
)
def test_empty_sources_produce_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
