"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and, where it
has one, the job that applies it to a folder of tables.
"""
