"""Standalone queries. Each takes a SparkSession and a landing folder, and returns a DataFrame.

No existing store is required: queries that write tables create a new one in scratch space.
"""
