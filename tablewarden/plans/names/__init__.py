"""Collation-aware sorting, matching and searching of names."""
