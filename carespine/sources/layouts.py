"""Mappings from column names to source headers.

Publishers rename headers between releases. To handle a rename without affecting downstream code,
update the mapping here or through `ColumnMaps.with_overrides`.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from carespine.functions.slots import ALL_SLOTS, code_column, switch_column

ColumnMap = Mapping[str, str]


def _build_slot_headers() -> dict[str, str]:
    headers = {}
    for slot in ALL_SLOTS:
        headers[code_column(slot)] = f"Healthcare Provider Taxonomy Code_{slot}"
        headers[switch_column(slot)] = (
            f"Healthcare Provider Primary Taxonomy Switch_{slot}"
        )
    return headers


def _upper_case_headers(columns: str) -> dict[str, str]:
    return {column: column.upper() for column in columns.split()}


# Headers as published in the four public extracts.
REGISTRY_HEADERS = {
    "npi": "NPI",
    "entity_type": "Entity Type Code",
    "replacement_npi": "Replacement NPI",
    "ein": "Employer Identification Number (EIN)",
    "org_name": "Provider Organization Name (Legal Business Name)",
    "last_name": "Provider Last Name (Legal Name)",
    "first_name": "Provider First Name",
    "addr1": "Provider First Line Business Practice Location Address",
    "city": "Provider Business Practice Location Address City Name",
    "state": "Provider Business Practice Location Address State Name",
    "zip": "Provider Business Practice Location Address Postal Code",
    "is_sole_prop": "Is Sole Proprietor",
    "is_subpart": "Is Organization Subpart",
    "parent_lbn": "Parent Organization LBN",
    **_build_slot_headers(),
}
ENROLLMENT_HEADERS = _upper_case_headers(
    "npi pecos_asct_cntl_id enrlmt_id provider_type_desc state_cd org_name first_name last_name"
)
REASSIGNMENT_HEADERS = _upper_case_headers("reasgn_bnft_enrlmt_id rcv_bnft_enrlmt_id")
FACILITY_HEADERS = _upper_case_headers(
    "prvdr_num fac_name st_adr city_name state_cd zip_cd prvdr_ctgry_cd"
)


@dataclass(frozen=True)
class ColumnMaps:
    """The column map for each source."""

    registry: ColumnMap = field(default_factory=REGISTRY_HEADERS.copy)
    enrollments: ColumnMap = field(default_factory=ENROLLMENT_HEADERS.copy)
    reassignments: ColumnMap = field(default_factory=REASSIGNMENT_HEADERS.copy)
    facilities: ColumnMap = field(default_factory=FACILITY_HEADERS.copy)

    def with_overrides(self, overrides: Mapping[str, ColumnMap]) -> "ColumnMaps":
        """Return a copy with header overrides applied, given as {source: {column: header}}."""
        maps = asdict(self)
        for source, headers in overrides.items():
            unknown_columns = sorted(set(headers) - set(maps.get(source, ())))
            if source not in maps or unknown_columns:
                raise ValueError(
                    f"unknown source or columns in column map: {source} {unknown_columns}"
                )
            maps[source] = {**maps[source], **headers}
        return ColumnMaps(**maps)
