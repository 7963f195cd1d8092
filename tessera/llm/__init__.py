"""Operators for preparing language-model training data.

Each module holds one operator; ``queries`` applies them to stored tables.
Nothing else in the library depends on this subpackage.
"""
