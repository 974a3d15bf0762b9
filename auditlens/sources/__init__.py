"""Readers for the trail tables and for raw trail log objects."""

from auditlens.sources.tables import read_table, trail_events

__all__ = ["read_table", "trail_events"]
