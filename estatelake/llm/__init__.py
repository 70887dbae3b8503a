"""Operators that prepare large text collections for training language models.

Each module holds one operator with its own general interface and a function of
``(spark, folder)`` that applies it to a whole table of that folder.  Intermediate tables are
written to the shared folder of the session (``spark.checkpoint.dir``).
"""
