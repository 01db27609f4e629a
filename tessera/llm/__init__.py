"""Operators that prepare training data for language models, each over whole tables.

Every module holds one operator: a function from DataFrames to a DataFrame that reads only the
columns it names. ``queries`` applies each of them to the tables of a folder. Operators that need a
result twice write it once under the folder named by ``spark.checkpoint.dir``, so a lost executor
costs a re-read, not a recomputation.
"""
