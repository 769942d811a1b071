"""Operators that turn a crawled text corpus into training data for language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables ``documents``, ``pages``, ``labels`` and ``benchmark`` of a folder.
"""
