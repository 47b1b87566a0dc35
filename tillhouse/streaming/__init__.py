"""Shared infrastructure for streaming jobs: the warehouse, output tables and joins over late-arriving data."""
