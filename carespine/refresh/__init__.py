"""Incremental table refreshes and history tracking based on weekly registry updates."""
