"""The star schema as lazy DataFrames: one fact table and five dimensions."""
