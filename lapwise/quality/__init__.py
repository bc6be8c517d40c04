"""Data quality checks: source validation and cross-source reconciliation."""
