"""Operators for preparing language-model training data: cleaning, de-duplication, mixing and tokenising.

Each module holds one operator with its own general interface; ``queries`` applies them to a folder
of tables. Nothing outside this package imports it.
"""
