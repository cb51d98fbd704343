"""Spark transformations shared by the corpus operators."""
