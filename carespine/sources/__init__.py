"""Readers for source extracts and writers for result tables."""
