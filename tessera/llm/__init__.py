"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames, and a
``run_*`` function of (spark, dataset folder) that applies it to a data set.
"""
