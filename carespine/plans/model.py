"""Data access layer over the build's tables for the analysis jobs.

A table written to the data folder by a Parquet build with default options is reused as long as its
sources are unchanged. Other tables are derived from the sources on demand. A folder with published
tables and no sources also works for jobs that only need those tables.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from carespine.plans import tables
from carespine.plans.bridge import bridge_ccn_npi
from carespine.plans.build import read_table_if_current
from carespine.plans.inputs import SourcePaths
from carespine.runtime.files import exists
from carespine.runtime.scratch import materialize, materialize_all
from carespine.sources.published import find_published_path
from carespine.sources.tables import read_table


class MatchResult(NamedTuple):
    """Both sides of the facility match and the links between them, materialized for cheap reuse."""

    facilities: DataFrame
    organizations: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class ProviderModel:
    """Input tables for the jobs that run on a data folder.

    `through` is the last identity column that the caller needs. The `stored_` methods return
    tables materialized on disk, for jobs that read them more than once.
    """

    spark: SparkSession
    data_dir: str

    def source(self, name: str) -> DataFrame:
        """Read a source table from the data folder."""
        return read_table(self.spark, self.data_dir, name)

    def built(self, name: str) -> DataFrame | None:
        """Return a previously built table, or None if the folder has no reusable copy."""
        sources = SourcePaths.in_folder(self.data_dir)
        if exists(self.spark, sources.registry) or exists(
            self.spark, sources.facilities
        ):
            return read_table_if_current(self.spark, sources, self.data_dir, name)
        published_path = find_published_path(self.spark, self.data_dir, name)
        return self.spark.read.parquet(published_path) if published_path else None

    def providers(self, through: str = "tin_status") -> DataFrame:
        """Return the provider dimension, dim_npi."""
        if existing_df := self.built("dim_npi"):
            return existing_df.select(tables.get_identity_columns(through))
        return tables.dim_npi(self.source("npi_registry"), through=through)

    def organizations(self, through: str = "zip5") -> DataFrame:
        """Return the provider dimension filtered to organizations."""
        if existing_df := self.built("dim_npi"):
            return tables.filter_organizations(existing_df).select(
                tables.get_identity_columns(through)
            )
        return tables.dim_organizations(self.source("npi_registry"), through)

    def taxonomies(self) -> DataFrame:
        """Return the long-format table of specialties, bridge_npi_taxonomy."""
        existing_df = self.built("bridge_npi_taxonomy")
        return existing_df or tables.bridge_npi_taxonomy(self.source("npi_registry"))

    def facilities(self) -> DataFrame:
        """Return the facility dimension, dim_ccn."""
        return self.built("dim_ccn") or tables.dim_ccn(self.source("facilities"))

    def reassignments(self) -> DataFrame:
        """Return the resolved reassignments, rel_reassignment."""
        if existing_df := self.built("rel_reassignment"):
            return existing_df
        return tables.rel_reassignment(
            self.source("enrollments"), self.source("reassignments")
        )

    def billing_links(self) -> DataFrame:
        """Return the distinct pairs of an individual's NPI and an NPI that they may bill under."""
        if existing_df := self.built("rel_reassignment"):
            return tables.get_resolved_pairs(existing_df)
        return tables.billing_links(
            self.source("enrollments"), self.source("reassignments")
        )

    def stored_billing_links(self) -> DataFrame:
        """Return `billing_links` materialized on disk."""
        return materialize(self.billing_links(), "billing-links")

    def stored_match_sides(self) -> list[DataFrame]:
        """Return `facilities` and `organizations` materialized on disk."""
        facilities = self.built("dim_ccn")
        providers = self.built("dim_npi")
        if facilities and providers:
            organizations = tables.filter_organizations(providers)
            return [
                facilities,
                organizations.select(tables.get_identity_columns("zip5")),
            ]
        return materialize_all(
            facilities=self.facilities(), organizations=self.organizations()
        )

    def stored_facility_links(self) -> DataFrame:
        """Return the facility-to-organization links, bridge_ccn_npi, materialized on disk."""
        return self._links_between(self.facilities(), self.organizations())

    def stored_match(self) -> MatchResult:
        """Return `stored_match_sides` together with the links between them."""
        match_inputs = self.stored_match_sides()
        return MatchResult(*match_inputs, self._links_between(*match_inputs))

    def _links_between(
        self, facilities: DataFrame, organizations: DataFrame
    ) -> DataFrame:
        existing_df = self.built("bridge_ccn_npi")
        return existing_df or materialize(
            bridge_ccn_npi(facilities, organizations), "facility-links"
        )
