"""Composite jobs: feature tables, tuned models, scoring and table upkeep."""
