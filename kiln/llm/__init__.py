"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents or web pages, with a
query that applies it to the whole table of a folder. Operators take DataFrames
and column names; they run as Spark jobs whose tasks work on Arrow batches.
"""
