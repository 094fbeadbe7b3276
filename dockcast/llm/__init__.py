"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface (DataFrames and
parameters in, DataFrames out); ``queries`` applies them to the tables of a
data folder.
"""
