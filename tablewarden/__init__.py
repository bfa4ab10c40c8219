"""Load, validate, repair, modify, copy and report on relational tables with Spark."""

__version__ = "0.1.0"
