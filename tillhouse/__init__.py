"""A real-time PySpark retail warehouse that builds dimensions, facts, windows, profiles and reports from raw topics."""
