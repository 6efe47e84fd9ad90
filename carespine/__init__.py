"""Build, validate, refresh and analyse a health provider master with Apache Spark.

The master has one row per National Provider Identifier (NPI). It is built from four public
extracts: the provider registry, insurance enrollments, billing reassignments and certified
facilities. The main entry point is `carespine.plans.build.run_build`.
"""

__version__ = "0.1.0"
