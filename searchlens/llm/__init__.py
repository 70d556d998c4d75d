"""Operators for preparing text corpora for language-model training.

Each module holds one operator as a function of DataFrames, and a thin query of
``(spark, tables_dir)`` that applies it to a whole table.
"""
