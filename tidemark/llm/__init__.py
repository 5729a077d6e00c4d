"""Operators that prepare text corpora for training language models.

Each module holds one operator: a general DataFrame function and a job of
``(spark, data_dir)`` that applies it to the tables of a folder.
"""
