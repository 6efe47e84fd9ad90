"""Per-job tests for ties, nulls and boundaries, using synthetic rows and hand-computed results."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from carespine.billing.peers import specialty_peer_payments
from carespine.billing.retired import claims_under_retired_npis
from carespine.enrichment.tax_ids import nonprofit_ein_match
from carespine.matching.crosswalk import reviewed_facility_crosswalk
from carespine.matching.enrollments import recover_enrollment_npis
from carespine.matching.inspection import unbridged_facility_triage
from carespine.matching.tuning import match_threshold_sweep
from carespine.networks.organizations import subpart_parent_links
from carespine.refresh.history import claims_provider_as_of, provider_history
from carespine.streaming.registry import stream_provider_status
from tests.support.compare import to_sorted_rows
from tests.support.folders import write_data_folder

# 25-character names. The variants have similarity scores of exactly 96, 88 and 84 against NAME.
NAME, NAME_96, NAME_88, NAME_84 = ("A" * (25 - n) + "B" * n for n in (0, 1, 3, 4))


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *columns, **tables):
        result_df = job(spark, write_data_folder(tmp_path, **tables))
        return to_sorted_rows(result_df.select(*columns or result_df.columns))

    return run_job


def march_timestamp(day, hour=0):
    return datetime(2026, 3, day, hour, tzinfo=timezone.utc)


def organization(npi, name, zip_code="10001", **more):
    return {"npi": npi, "entity_type": "2", "org_name": name, "zip": zip_code, **more}


def facility(ccn, name, zip_code="10001"):
    return {"prvdr_num": ccn, "fac_name": name, "zip_cd": zip_code}


def update(update_id, updated_at, record):
    return {
        "update_id": update_id,
        "updated_at": updated_at,
        "received_at": march_timestamp(30),
        **record,
    }


NAME_CHANGE_TABLES = {
    "npi_registry": [organization("1", "Old")],
    "registry_updates": [
        update(9, march_timestamp(2), organization("1", "Old")),
        update(4, march_timestamp(5), organization("1", "New")),
        update(3, march_timestamp(5), organization("1", "Loses the tie")),
        update(1, march_timestamp(8, hour=1), organization("1", "Old")),
        update(5, march_timestamp(6), organization("2", None)),
    ],
}


def test_history_collapses_consecutive_identical_records_into_one_version(run):
    columns = "npi", "version_no", "valid_from", "valid_to", "org_name"
    assert run(provider_history, *columns, **NAME_CHANGE_TABLES) == [
        ("1", 1, None, march_timestamp(5), "Old"),
        ("1", 2, march_timestamp(5), march_timestamp(8, hour=1), "New"),
        ("1", 3, march_timestamp(8, hour=1), None, "Old"),
        ("2", 1, march_timestamp(6), None, None),
    ]


def test_as_of_join_uses_version_valid_at_start_of_service_date(run):
    service_dates = [date(2026, 3, day) for day in (4, 5, 8, 9)] + [None]
    claims = [
        {
            "claim_id": claim_id,
            "service_date": service_date,
            "billing_npi": "1",
            "rendering_npi": "2",
        }
        for claim_id, service_date in enumerate(service_dates)
    ]
    columns = (
        "claim_id",
        "billing_version_no",
        "billing_org_name",
        "rendering_version_no",
    )
    assert run(
        claims_provider_as_of, *columns, payer_claims=claims * 2, **NAME_CHANGE_TABLES
    ) == [
        (0, 1, "Old", None),
        (1, 2, "New", None),
        (2, 2, "New", 1),
        (3, 3, "Old", 1),
        (4, None, None, None),
    ]


def test_provider_status_orders_updates_by_event_time_then_id(run):
    active = organization("1", "Oak")
    deactivated = {"npi": "1"}
    events = [
        (7, march_timestamp(1), deactivated),
        (3, march_timestamp(2), active),
        (2, march_timestamp(2), deactivated),
        (1, march_timestamp(3), active),
    ]
    updates = [update(*event) for event in events * 2]
    assert run(stream_provider_status, registry_updates=updates) == [
        ("1", 4, True, march_timestamp(2), 1, 1)
    ]


def test_ein_match_breaks_ties_by_tax_year_then_ein_then_name(run):
    filings = [
        ("1", 2022, "Oak Clinic", "10001"),
        ("3", 2024, "Clinic Oak", "10001"),
        ("2", 2024, "oak clinic", "10001"),
        ("2", 2024, "Oak Clinic Inc", "10001-1234"),
        ("4", 2025, "Oak Clinics", "10001"),
        ("5", 2024, NAME_88, "20002"),
        ("6", 2025, NAME_84, "20002"),
        ("7", 2024, "Nowhere", None),
    ]
    registry = [organization("a", "OAK CLINIC"), organization("b", NAME, "20002")]
    assert run(
        nonprofit_ein_match,
        npi_registry=[*registry, organization("c", "Nowhere", None)],
        nonprofit_filings=[
            dict(zip(["ein", "tax_year", "filer_name", "zip"], f)) for f in filings
        ],
    ) == [
        ("a", "2", "Oak Clinic Inc", 2024, 100.0, 4),
        ("b", "5", NAME_88, 2024, 88.0, 1),
    ]


def test_parent_match_prefers_zip_then_state_then_national_scope(run):
    def subpart(npi, zip_code, state, parent="health oak", name="Unit"):
        return organization(
            npi, name, zip_code, state=state, is_subpart="Y", parent_lbn=parent
        )

    registry = [
        organization("1", "Oak Health", None, state="TX"),
        organization("2", "Oak Health LLC", "20002", state="NY"),
        organization("3", "OAK HEALTH", "10001", state="NY"),
        subpart("a", "10001", "NY"),
        subpart("b", "30003", "NY"),
        subpart("c", None, None),
        subpart("d", "10001", "NY", parent=None),
        subpart("e", "10001", "NY", parent="Itself", name="Itself"),
    ]
    columns = "npi", "parent_npi", "match_scope", "candidate_count"
    assert run(subpart_parent_links, *columns, npi_registry=registry) == [
        ("a", "3", "zip5", 3),
        ("b", "2", "state", 3),
        ("c", "1", "national", 3),
        ("d", None, "none", 0),
        ("e", None, "none", 0),
    ]


def test_sweep_counts_scores_at_or_above_each_threshold(run):
    competing_candidates = [organization("1", NAME_96), organization("2", NAME_88)]
    tied_candidates = [organization(npi, NAME_84, "20002") for npi in "34"]
    facilities = [
        facility("a", NAME),
        facility("b", NAME),
        facility("c", NAME, "20002"),
    ]
    tables = {
        "npi_registry": competing_candidates + tied_candidates,
        "facilities": [*facilities, facility("d", None)],
    }
    counts = (
        [(3, 1, 3, 2)] * 10
        + [(2, 2, 2, 1)] * 4
        + [(2, 2, 0, 1)] * 8
        + [(0, 4, 0, 0)] * 4
    )
    expected = [(threshold, *row) for threshold, row in enumerate(counts, start=75)]
    assert run(match_threshold_sweep, **tables) == expected


def test_triage_reports_reason_and_breaks_score_ties_by_lowest_npi(run):
    registry = list(map(organization, "210", [NAME_84, NAME_84[::-1], "Z"]))
    facilities = [
        facility("a", NAME),
        facility("b", "The Inc"),
        facility("c", NAME, "20002"),
    ]
    columns = "ccn", "reason", "best_npi", "best_score"
    tables = {"npi_registry": registry, "facilities": facilities}
    assert run(unbridged_facility_triage, *columns, **tables) == [
        ("a", "below_threshold", "1", 84.0),
        ("b", "empty_name", None, None),
        ("c", "no_candidate", None, None),
    ]


def test_latest_review_overrides_match_score(run):
    review_decisions = [
        ("confirmed", "2", True, 2),
        ("confirmed", "far", True, 1),
        ("elsewhere", "1", True, 1),
        ("elsewhere", "far", True, 1),
        ("next", "1", False, 2),
        ("next", "1", True, 1),
        ("none left", "1", False, 1),
        ("none left", "2", False, 1),
        ("untouched", "unknown", True, 1),
    ]
    reviews = [
        {
            "review_id": review_id,
            "ccn": ccn,
            "npi": npi,
            "is_match": is_match,
            "reviewed_at": march_timestamp(day),
        }
        for review_id, (ccn, npi, is_match, day) in enumerate(review_decisions)
    ]
    registry = [
        organization("1", NAME),
        organization("2", NAME_88),
        organization("far", NAME, "9"),
    ]
    facilities = [facility(row[0], NAME) for row in review_decisions] + [
        facility("without", "Z")
    ]
    tables = {
        "npi_registry": registry,
        "facilities": facilities,
        "link_reviews": reviews,
    }
    assert run(reviewed_facility_crosswalk, **tables) == [
        ("confirmed", "2", "reviewed", 88.0, 0, "1"),
        ("elsewhere", "far", "reviewed", None, 3, "1"),
        ("next", "2", "matched", 88.0, None, "1"),
        ("none left", None, "rejected", None, None, "1"),
        ("untouched", "1", "matched", 100.0, None, "1"),
        ("without", None, "unlinked", None, None, None),
    ]


def test_npi_recovery_requires_unique_best_match(run):
    person = {"first_name": "Ann", "last_name": "Lee"}
    registry = [
        {"npi": npi, "entity_type": "1", "state": "NY", **person} for npi in "12"
    ]
    registry += [
        organization("3", NAME_96, state="NY"),
        organization("4", NAME_88, state="NY"),
    ]
    enrollments = [
        {"enrlmt_id": "I1", "npi": "123", "state_cd": "NY", **person},
        {"enrlmt_id": "I2", "npi": "1234567890", "state_cd": "NY", **person},
        {"enrlmt_id": "I3", "state_cd": "ny", **person},
        {"enrlmt_id": "O1", "state_cd": "NY", "org_name": NAME},
        {"enrlmt_id": "O1", "state_cd": "NY", "org_name": NAME[:-1] + "C"},
    ]
    edges = [("I1", "O1"), ("I1", "O1"), ("O1", "O1"), ("", "O1"), (None, "O1")]
    reassignments = [
        {"reasgn_bnft_enrlmt_id": src, "rcv_bnft_enrlmt_id": dst} for src, dst in edges
    ]
    tables = {
        "npi_registry": registry,
        "enrollments": enrollments,
        "reassignments": reassignments,
    }
    assert run(recover_enrollment_npis, **tables) == [
        ("I1", None, 100.0, 2, 1),
        ("I3", None, None, 0, 0),
        ("O1", "3", 96.0, 1, 3),
    ]


def test_retired_npis_are_reported_once_per_claim_and_role(run):
    replacements = {"1": "2", "2": "3", "4": "4", "5": "9", "6": None}
    registry = [
        {"npi": old, "replacement_npi": new} for old, new in replacements.items()
    ]
    claim = {
        "claim_id": 1,
        "billing_npi": "1",
        "rendering_npi": "4",
        "attending_npi": "5",
    }
    claims = [claim, claim, {"claim_id": 2, "billing_npi": "3", "rendering_npi": "6"}]
    tables = {
        "npi_registry": [*registry, organization("3", "Oak")],
        "payer_claims": claims,
    }
    assert [row[:7] for row in run(claims_under_retired_npis, **tables)] == [
        (1, "attending", "5", "9", 1, "unlisted", False),
        (1, "billing", "1", "3", 2, "resolved", True),
        (1, "rendering", "4", None, None, "cycle", False),
    ]


def test_peer_payments_rank_ties_equally_and_use_exact_median(run):
    payments = [
        ("1", None),
        ("2", "0.01"),
        ("3", "0.02"),
        ("4", "5.02"),
        ("4", "-5"),
        ("5", "7"),
    ]
    claims = [
        {
            "claim_id": claim_id,
            "rendering_npi": npi,
            "paid_amount": amount and Decimal(amount),
        }
        for claim_id, (npi, amount) in enumerate(payments)
    ]
    taxonomy_codes = zip("123456", "AAAABA")
    registry = [
        {"npi": npi, "entity_type": "1", "taxonomy_code_1": code}
        for npi, code in taxonomy_codes
    ]
    assert run(
        specialty_peer_payments, npi_registry=registry, payer_claims=claims * 2
    ) == [
        ("1", "A", 1, Decimal("0.00"), 4, 0.015, 0.0),
        ("2", "A", 1, Decimal("0.01"), 4, 0.015, 0.25),
        ("3", "A", 1, Decimal("0.02"), 4, 0.015, 0.5),
        ("4", "A", 2, Decimal("0.02"), 4, 0.015, 0.5),
        ("5", "B", 1, Decimal("7.00"), 1, 7.0, 0.0),
    ]
