"""Reusable DataFrame transformations. Nothing in this package writes to the store."""
