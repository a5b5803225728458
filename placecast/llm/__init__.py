"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (DataFrame in, DataFrame
out) and one report function of (spark, base_dir) that applies it to a whole
input table.
"""
