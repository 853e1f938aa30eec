"""Policy lifecycle: in-force cover, renewals and version history."""
