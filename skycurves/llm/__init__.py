"""Operators that prepare a corpus of documents for training language models.

Documents are rows with a `doc_id` and a `text`. README.md in this folder describes the operators.
"""
