"""Operators that turn web pages, documents and conversations into training data for language models.

Nothing else in the library depends on this package. Every operator reads only its documented columns, so
extra columns can have any name. Empty input produces an empty result.
"""
