"""Test suite for starmart."""
