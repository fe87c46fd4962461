"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; ``jobs`` applies each of them to
its whole source table. Nothing else in the library imports this subpackage.
"""
