"""Starmart builds and maintains a star schema from monthly taxi trip files using Spark."""

__version__ = "0.1.0"
