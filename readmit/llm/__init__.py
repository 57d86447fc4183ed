"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and, at its end,
a job ``(spark, folder) -> DataFrame`` that applies it to a whole table of the
folder. Operators read only the columns they name, so extra columns never clash.
"""
