"""Operators that turn a corpus of web documents into training data.

Each module holds one operator with its own interface, and one function of
``(spark, data_dir)`` that applies it to a whole table.
"""
