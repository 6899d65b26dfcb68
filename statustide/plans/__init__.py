"""Analyses declared as DataFrame plans.

Each consists of a DataFrame transformation and a query function that takes ``(spark, data_dir)`` and applies it
to the stored tables. The ``.sql`` files contain the equivalent DuckDB queries.
"""
