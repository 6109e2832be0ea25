"""Readers for trip files, raw tables and zone lookups, and discovery of available months."""
