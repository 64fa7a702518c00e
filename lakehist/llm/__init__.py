"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrame to DataFrame with
its parameters as arguments.  ``jobs`` applies the operators to the tables of
a data folder.
"""
