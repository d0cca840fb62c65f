"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface, and below it
the job of ``(spark, location)`` that applies the operator to a whole table.
"""
