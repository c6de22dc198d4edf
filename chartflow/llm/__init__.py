"""Operators for preparing language-model training data on Spark.

Each module holds one operator with its own interface; ``jobs`` applies them to
the ``documents``, ``embeddings`` and ``labels`` tables.
"""
