"""Warehouse models as DataFrame transformations. Materialization is handled by `plans`."""
