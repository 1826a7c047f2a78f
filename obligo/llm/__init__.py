"""Preparation of text corpora for language-model training.

Each module is one operator on a table of documents (or vectors); ``queries``
applies them to a folder of tables.  Operators take a DataFrame and column
names and return a new DataFrame with their own columns only, so extra input
columns never clash.  Python code runs inside Spark tasks on Arrow batches;
this package must therefore be importable on the executors.
"""
