"""Operators that prepare text, conversations and vectors for training language models.

Each module holds one operator and the job that applies it to the tables of a
folder.  The operators take DataFrames and column names; the jobs take
``(spark, base_dir)`` and read ``documents``, ``labels``, ``embeddings`` or
``conversations`` there.  Nothing outside this package imports it.
"""
