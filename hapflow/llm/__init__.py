"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` has one
function of ``(spark, tables_dir)`` per operator that applies it to its table.
"""
