"""Operators for preparing language-model training corpora on Spark.

Each module holds one operator with a general interface; ``reports`` holds the
per-table reports built on them.
"""
