"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function on DataFrames with its own parameters and
full output, and beside it the ready-made job of (spark, data_dir) that runs it with
production settings over a whole table.
"""
