"""Reusable relational DataFrame transformations, independent of any specific database."""
