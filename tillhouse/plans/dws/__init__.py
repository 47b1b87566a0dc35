"""Summary layer: facts aggregated by event-time window."""
