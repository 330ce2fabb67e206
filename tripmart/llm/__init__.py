"""Operators that prepare large text corpora for training language models.

Each module holds one operator and the job that applies it to a folder of
corpus tables. Nothing else in the library imports this subpackage.
"""
