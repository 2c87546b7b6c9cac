"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents, and a job of
``(spark, sf_dir)`` that applies it to the whole table. Nothing else in the
library depends on this subpackage.
"""
