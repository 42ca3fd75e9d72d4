"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and one query of
``(spark, folder)`` that applies it to a whole table of that folder. Nothing
else in the package imports this subpackage.
"""
