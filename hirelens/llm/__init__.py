"""Corpus preparation for language-model training.

Each module holds one operator on plain DataFrames and, below it, the job that
applies it to the tables of a folder. Nothing outside this package imports it.
"""
