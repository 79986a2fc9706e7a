"""Operators that prepare text corpora for training language models.

Each module holds one operator as a DataFrame function with its own general
interface; ``queries`` applies them to whole tables. Nothing else in the
library imports this subpackage.
"""
