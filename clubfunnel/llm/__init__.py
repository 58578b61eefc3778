"""Preparing text corpora for language-model training: cleaning, deduplication, mixing, encoding.

Every operator takes DataFrames and column names and returns a DataFrame; ``queries`` applies
them to a folder of tables. Nothing outside this package imports it.
"""
