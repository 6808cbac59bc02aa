"""Reusable DataFrame transformations that depend on columns but not on table storage locations."""
