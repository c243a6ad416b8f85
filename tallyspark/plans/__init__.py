"""Plans that chain operators into the sales job, its audit, and per-query report tables."""
