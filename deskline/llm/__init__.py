"""Operators that turn a web crawl or a document collection into training data for language models.

Nothing else in the library depends on this package. See ``README.md`` in this directory for the operators.
"""
