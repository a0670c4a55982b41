"""Operators that prepare web-scale text for training language models.

Each module holds one operator with its own interface and one job of the form
``job(spark, tables_dir)`` that applies it to a whole stored table.
"""
