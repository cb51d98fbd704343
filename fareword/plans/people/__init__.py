"""Jobs on ``(name, age)`` pairs: a minimal example of a mean-by-key aggregation."""
