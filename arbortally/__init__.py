"""Spark aggregations, comparisons and reports for yearly tree-treatment campaigns."""

__version__ = "0.1.0"
