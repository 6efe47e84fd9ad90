"""Maps each job with an exact expected result to its reference SQL statement."""

from carespine.billing import claims, groups, peers, retired
from carespine.directory import lookups, published, relations, sites, specialties
from carespine.enrichment import inpatient, tax_ids
from carespine.learning import match_weights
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

SQL_STATEMENT_BY_JOB = {
    jobs.build_master: "master",
    jobs.build_national_trusted_unique: "master_trusted_unique",
    jobs.build_master_from_monthly_files: "master_from_monthly_files",
    jobs.build_state_slice: "master_of_one_state",
    jobs.build_dim_npi: "dim_npi",
    jobs.build_bridge_npi_taxonomy: "bridge_npi_taxonomy",
    jobs.build_rel_reassignment: "rel_reassignment",
    jobs.build_dim_ccn: "dim_ccn",
    jobs.build_bridge_ccn_npi: "bridge_ccn_npi",
    jobs.build_bridge_ccn_npi_exact: "bridge_ccn_npi_exact",
    jobs.build_coverage_report: "coverage_report",
    jobs.load_registry_csv: "registry_rows",
    jobs.publish_csv_and_parquet: "published_copies",
    jobs.spreadsheet_extracts: "extract_manifest",
    profiles.registry_header_drift: "registry_header_drift",
    profiles.source_column_profile: "source_column_profile",
    validation.validate_sources: "source_rule_failures",
    audits.taxonomy_slot_audit: "taxonomy_slot_issues",
    audits.reassignment_resolution_audit: "reassignment_resolution",
    audits.enrollment_registry_reconciliation: "enrollment_reconciliation",
    lookups.orgs_by_state: "orgs_by_state",
    lookups.providers_by_primary_taxonomy: "providers_by_primary_taxonomy",
    lookups.bridged_providers: "bridged_providers",
    lookups.state_organizations: "state_organizations",
    lookups.high_confidence_links: "high_confidence_links",
    lookups.active_providers: "active_providers",
    relations.taxonomies_per_provider: "taxonomies_per_provider",
    relations.billers_per_individual: "billers_per_individual",
    relations.individuals_per_biller: "individuals_per_biller",
    relations.facilities_per_organization: "facilities_per_organization",
    specialties.top_specialties_by_zip: "top_specialties_by_zip",
    specialties.taxonomy_cooccurrence: "taxonomy_cooccurrence",
    sites.practice_sites: "practice_sites",
    sites.duplicate_individuals: "duplicate_individuals",
    vocabulary.match_name_keys: "match_name_keys",
    vocabulary.noise_word_candidates: "noise_word_candidates",
    vocabulary.zip_block_profile: "zip_block_profile",
    inspection.fuzzy_candidate_pairs: "fuzzy_candidate_pairs",
    inspection.unbridged_facility_triage: "unbridged_facility_triage",
    inspection.link_review_sample: "link_review_sample",
    tuning.match_threshold_sweep: "match_threshold_sweep",
    tuning.review_threshold_curve: "review_threshold_curve",
    tuning.bridge_coverage_by_state_category: "bridge_coverage_by_state_category",
    wider.second_pass_city_match: "city_extended_bridge",
    wider.approx_statewide_name_match: "statewide_name_pairs",
    wider.address_link_suggestions: "address_link_suggestions",
    groups.effective_billing_npis: "effective_billing_npis",
    groups.billing_group_profile: "billing_group_profile",
    groups.billing_group_overlap: "billing_group_overlap",
    groups.facility_clinician_roster: "facility_clinician_roster",
    claims.claim_level_relationships: "claim_level_relationships",
    claims.reassignment_proxy_check: "reassignment_proxy_check",
    inpatient.inpatient_enrichment: "inpatient_enrichment",
    tax_ids.nonprofit_ein_match: "nonprofit_ein_match",
    tax_ids.tin_backfill_from_claims: "tin_backfill_from_claims",
    identity.registry_weekly_upsert: "updated_identities",
    identity.release_diff: "release_diff",
    master.refresh_master: "master_changes",
    links.refresh_facility_links: "link_changes",
    history.provider_history: "provider_history",
    history.claims_provider_as_of: "claims_provider_as_of",
    registry.stream_taxonomy_bridge_upsert: "current_taxonomies",
    registry.stream_provider_status: "provider_status",
    registry.stream_weekly_update_counts: "weekly_update_counts",
    candidates.stream_facility_candidates: "link_findings",
    screening.stream_claims_screening: "claim_problems",
    successors.replacement_npi_chains: "replacement_npi_chains",
    organizations.subpart_parent_links: "subpart_parent_links",
    organizations.subpart_hierarchy: "subpart_hierarchy",
    organizations.health_system_groups: "health_system_groups",
    organizations.organization_duplicate_clusters: "organization_duplicate_clusters",
    billing.billing_network_components: "billing_network_components",
    match_weights.learned_match_weights: "match_weights",
    published.query_published_build: "all_lookups",
    crosswalk.reviewed_facility_crosswalk: "facility_crosswalk",
    enrollments.recover_enrollment_npis: "suggested_enrollment_npis",
    retired.claims_under_retired_npis: "claims_under_retired_npis",
    peers.specialty_peer_payments: "specialty_peer_payments",
}
