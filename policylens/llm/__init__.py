"""Operators for preparing text corpora for language-model training.

Every operator takes and returns Spark DataFrames and names the columns it reads
through arguments; ``jobs`` holds the named jobs that apply them to the tables of
a data folder.
"""
