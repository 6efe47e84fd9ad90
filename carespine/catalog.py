"""Catalog of the jobs that the CLI can run on a data folder, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from carespine.billing import claims, groups, peers, retired
from carespine.directory import lookups, published, relations, sites, specialties
from carespine.enrichment import inpatient, tax_ids
from carespine.learning import (
    group_segments,
    link_classifier,
    match_weights,
    org_taxonomy,
)
from carespine.matching import (
    crosswalk,
    enrollments,
    inspection,
    tuning,
    vocabulary,
    wider,
)
from carespine.networks import billing, organizations, successors
from carespine.plans import jobs
from carespine.quality import audits, profiles, validation
from carespine.refresh import history, identity, links, master
from carespine.streaming import candidates, registry, screening

_JOBS = (
    jobs.build_master,
    jobs.build_national_trusted_unique,
    jobs.build_master_from_monthly_files,
    jobs.build_state_slice,
    jobs.resume_build,
    jobs.build_dim_npi,
    jobs.build_bridge_npi_taxonomy,
    jobs.build_rel_reassignment,
    jobs.build_dim_ccn,
    jobs.build_bridge_ccn_npi,
    jobs.build_bridge_ccn_npi_exact,
    jobs.build_coverage_report,
    jobs.load_registry_csv,
    jobs.publish_csv_and_parquet,
    jobs.spreadsheet_extracts,
    validation.validate_sources,
    profiles.source_column_profile,
    profiles.registry_header_drift,
    audits.taxonomy_slot_audit,
    audits.reassignment_resolution_audit,
    audits.enrollment_registry_reconciliation,
    lookups.orgs_by_state,
    lookups.providers_by_primary_taxonomy,
    lookups.state_organizations,
    lookups.bridged_providers,
    lookups.high_confidence_links,
    lookups.active_providers,
    published.query_published_build,
    relations.taxonomies_per_provider,
    relations.billers_per_individual,
    relations.individuals_per_biller,
    relations.facilities_per_organization,
    specialties.top_specialties_by_zip,
    specialties.taxonomy_cooccurrence,
    specialties.approx_specialty_counts,
    sites.practice_sites,
    sites.duplicate_individuals,
    vocabulary.match_name_keys,
    vocabulary.noise_word_candidates,
    vocabulary.zip_block_profile,
    inspection.fuzzy_candidate_pairs,
    inspection.unbridged_facility_triage,
    inspection.link_review_sample,
    tuning.match_threshold_sweep,
    tuning.review_threshold_curve,
    tuning.bridge_coverage_by_state_category,
    wider.second_pass_city_match,
    wider.approx_statewide_name_match,
    wider.address_link_suggestions,
    crosswalk.reviewed_facility_crosswalk,
    enrollments.recover_enrollment_npis,
    groups.effective_billing_npis,
    groups.billing_group_profile,
    groups.billing_group_overlap,
    groups.facility_clinician_roster,
    groups.approx_group_size_quantiles,
    claims.claim_level_relationships,
    claims.reassignment_proxy_check,
    retired.claims_under_retired_npis,
    peers.specialty_peer_payments,
    inpatient.inpatient_enrichment,
    tax_ids.nonprofit_ein_match,
    tax_ids.tin_backfill_from_claims,
    identity.registry_weekly_upsert,
    identity.release_diff,
    master.refresh_master,
    links.refresh_facility_links,
    history.provider_history,
    history.claims_provider_as_of,
    registry.stream_taxonomy_bridge_upsert,
    registry.stream_provider_status,
    registry.stream_weekly_update_counts,
    candidates.stream_facility_candidates,
    screening.stream_claims_screening,
    successors.replacement_npi_chains,
    organizations.subpart_parent_links,
    organizations.subpart_hierarchy,
    organizations.health_system_groups,
    organizations.organization_duplicate_clusters,
    billing.billing_network_components,
    billing.billing_network_rank,
    billing.billing_network_communities,
    link_classifier.learned_link_classifier,
    link_classifier.unlabelled_link_scores,
    match_weights.learned_match_weights,
    org_taxonomy.learned_org_taxonomy,
    group_segments.learned_billing_group_segments,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
