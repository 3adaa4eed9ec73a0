"""Preparing text corpora for language-model training.

Operators take and return Spark DataFrames and keep no state on the driver that grows with
the data. ``jobs`` applies them to the tables of a folder. Intermediate tables are written
under the session's ``spark.checkpoint.dir``, which all executors share.
"""
