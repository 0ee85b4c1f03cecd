"""Models trained on the tables. Each is fitted with aggregations, so results are deterministic across runs."""
