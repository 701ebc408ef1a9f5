"""Model dependencies and the jobs that build the warehouse."""
