"""Structured Streaming jobs for the registry update and claims feeds.

Each job processes the available files and then stops. Rerunning it with the same `out_dir`
resumes from its checkpoint.
"""
