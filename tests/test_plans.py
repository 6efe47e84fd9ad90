"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from carespine.directory.lookups import in_state
from carespine.plans.bridge import bridge_ccn_npi
from carespine.plans.master import master
from carespine.plans.model import ProviderModel
from carespine.plans.tables import dim_npi
from carespine.runtime.scratch import materialize, materialize_all
from tests.support.sessions import configured


@pytest.fixture
def model(spark, awkward_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield ProviderModel(spark, awkward_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan):
    """Return the operator names in a formatted plan, ordered from leaves to root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_npis_are_partially_deduplicated_before_single_shuffle(model, plan_of):
    operators = get_plan_operators(plan_of(model.providers()))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_trusted_registry_and_taxonomy_table_use_one_scan_and_no_shuffle(
    model, plan_of
):
    for df in (
        dim_npi(model.source("npi_registry"), trusted_unique=True),
        model.taxonomies(),
    ):
        operators = get_plan_operators(plan_of(df))
        assert operators.count("Scan") == 1 and "Exchange" not in operators


def test_organizations_scan_prunes_taxonomy_columns_and_pushes_down_filter(
    model, plan_of
):
    plan = plan_of(model.organizations())
    assert "taxonomy" not in plan and "EqualTo(entity_type,2)" in plan


def test_name_matching_uses_equi_join_and_scores_once(model, plan_of):
    operators = get_plan_operators(
        plan_of(bridge_ccn_npi(model.facilities(), model.organizations()))
    )
    assert operators.count("ArrowEvalPython") == 1
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        operators
    )
    assert "BroadcastExchange" not in operators


def test_master_shuffles_each_input_once(model, plan_of):
    input_dfs = materialize_all(
        providers=model.providers(),
        codes=model.taxonomies(),
        billing=model.reassignments(),
    )
    operators = get_plan_operators(
        plan_of(master(*input_dfs, model.stored_facility_links()))
    )
    assert operators.count("Exchange") == operators.count("Scan") == 5


def test_state_filter_is_pushed_down_to_materialized_table_scan(model, plan_of):
    plan = plan_of(in_state(materialize(model.providers(), "providers"), "NY", "2"))
    assert "EqualTo(state,NY)" in plan and "EqualTo(entity_type,2)" in plan
