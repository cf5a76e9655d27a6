"""Operators that prepare text corpora for language-model training.

Each module holds one operator (``DataFrame -> DataFrame``) and the query
that applies it to the ``documents`` table of a folder.
"""
