"""Operators for preparing language-model training text with Spark.

Each module holds one operator (a function from DataFrames to a DataFrame) and
the job that runs it over a data folder's tables.
"""
