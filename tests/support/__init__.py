"""Synthetic test tables and slow but simple reference implementations of the jobs."""
