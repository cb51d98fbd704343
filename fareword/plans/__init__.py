"""Batch jobs grouped by domain. Each package's ``queries`` module runs them on a data directory."""
