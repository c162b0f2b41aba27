"""Operators that prepare text corpora for language-model training.

Each module holds one operator as plain functions from DataFrames to a
DataFrame, and one ``*_query(spark, tables_dir)`` job that applies it to a whole
table with its default parameters.
"""
