"""Batch jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Each ``*_sql`` module reimplements the corresponding module's jobs in plain DuckDB SQL; the tests compare the two.
"""
