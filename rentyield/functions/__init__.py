"""Builders for row-level Spark SQL expressions."""
