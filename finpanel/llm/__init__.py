"""Operators that turn crawled pages, documents and conversations into training data.

Each module holds one operator with its own general interface; `queries` applies
them to whole tables.
"""
