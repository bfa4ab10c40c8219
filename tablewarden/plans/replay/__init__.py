"""Replay the full change log with all database constraints enforced."""
