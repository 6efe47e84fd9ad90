"""Test that registry-wide NPI sets are never broadcast, regardless of planner size estimates."""

import pytest

from carespine.billing import retired
from carespine.networks.successors import replacement_npi_chains
from tests.support.compare import to_sorted_rows
from tests.support.folders import write_data_folder

REGISTRY = [
    {"npi": "1", "replacement_npi": "2"},
    {"npi": "2", "entity_type": "1"},
    {"npi": "3", "replacement_npi": "4"},
]


@pytest.fixture
def data_dir(tmp_path):
    claims = [
        {"claim_id": 7, "billing_npi": "1", "rendering_npi": "3", "attending_npi": "2"}
    ]
    return write_data_folder(tmp_path, npi_registry=REGISTRY, payer_claims=claims)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_replacement_chains_do_not_broadcast_registry_npis(spark, data_dir):
    chains_df = replacement_npi_chains(spark, data_dir)
    assert "Broadcast" not in get_executed_plan(chains_df)
    assert to_sorted_rows(chains_df) == [
        ("1", "2", 1, "resolved"),
        ("3", "4", 1, "unlisted"),
    ]


def test_retired_npi_claims_do_not_broadcast_active_npis(spark, data_dir, monkeypatch):
    plans = []
    original_materialize = retired.materialize

    def materialize_spy(df, label):
        plans.append(get_executed_plan(df))
        return original_materialize(df, label)

    monkeypatch.setattr(retired, "materialize", materialize_spy)
    claims_df = retired.claims_under_retired_npis(spark, data_dir)
    assert plans and not any("Broadcast" in plan for plan in plans)
    actual = to_sorted_rows(
        claims_df.select("provider_role", "final_npi", "final_is_active")
    )
    assert actual == [("billing", "2", True), ("rendering", "4", False)]
