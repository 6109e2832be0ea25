"""Aggregates for analysts and dashboards.

Trips are pre-aggregated by location id before joining the zone lookup, to avoid skew from busy
zones.
"""
