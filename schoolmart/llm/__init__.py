"""Operators that prepare text for training language models.

Each operator takes and returns DataFrames. Spark partitions, shuffles and groups the data; within
a task, NumPy processes batches of about 1 MB. Nothing else in the library imports this package.
"""
