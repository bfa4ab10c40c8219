"""Tests for tablewarden."""
