"""Column expressions. Each takes column names (or SQL fragments) and returns one ``Column``."""
