"""Generic, skew-tolerant DataFrame transformations."""
