"""Training-data operators: tokenizing, cleaning, deduplicating and searching texts.

Every operator takes a DataFrame with an id column and a text (or vector)
column, reads nothing else from it, and returns its own columns, so extra
input columns never clash. ``jobs`` has one ``(spark, data_dir)`` entry point
per operator over the ``documents``, ``embeddings`` and ``benchmark`` tables.
"""
