"""Predefined reports and jobs over a directory of archived feed tables.

Each is a function that takes a SparkSession and that directory, and returns a DataFrame. Jobs that persist data write
to a new directory under ``spark.checkpoint.dir`` unless an ``output`` directory is given.
"""
