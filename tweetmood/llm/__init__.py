"""Operators for preparing language-model training text on Spark.

Each module holds one operator: a function from a DataFrame of texts to a
DataFrame of results, and a ``*_report`` job that applies it to a table and
derives a compact row for each document.
"""
