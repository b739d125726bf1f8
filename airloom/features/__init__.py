"""Model features and labels derived from individual snapshots and per-city history."""
