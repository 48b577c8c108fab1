"""Operators for preparing language-model training data.

Each module holds one operator over tables of documents or conversations; the
functions in ``jobs`` apply them to a data folder.
"""
