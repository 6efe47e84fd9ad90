"""Enrich the public data with tax IDs and hospital utilization from other sources."""
