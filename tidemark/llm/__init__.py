"""Preparation of text corpora for training language models.

Operators take DataFrames and return DataFrames; :mod:`tidemark.llm.queries`
applies each of them to a folder of tables.
"""
