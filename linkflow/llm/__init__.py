"""Preparation of text corpora for training language models.

Every module holds one operator with its own general interface, and a job
``(spark, data_dir) -> DataFrame`` that applies it to a stored table.  Nothing
else in the library imports this package.
"""
