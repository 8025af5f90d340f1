"""Operators that turn crawled pages and raw documents into training data for language models.

This subpackage depends on the library's shared helpers; nothing else in the library depends on it.
"""
