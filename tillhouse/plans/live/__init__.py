"""Live views: jobs that drop late messages in exchange for bounded state and low batch latency."""
