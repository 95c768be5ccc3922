"""Preparation of training text for language models: cleaning, matching, filtering and mixing.

Each module holds one operator, a function from DataFrame to DataFrame, and a query of
``(spark, folder)`` that applies it to the stored tables.
"""
