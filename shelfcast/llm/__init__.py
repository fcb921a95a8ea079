"""Preparing text corpora for language-model training.

Each module holds one operator as DataFrame functions and, at its end, the
job ``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
