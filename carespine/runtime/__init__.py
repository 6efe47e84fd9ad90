"""Spark runtime utilities for all jobs: session configuration, scratch storage and threading."""
