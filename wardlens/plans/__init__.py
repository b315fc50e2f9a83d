"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Each ``x_sql`` module defines the expected results of the jobs in module ``x`` as simple DuckDB reference queries.
The tests compare job output against these queries; the jobs themselves never run them.
"""
