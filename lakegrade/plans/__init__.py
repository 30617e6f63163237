"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns its result as a DataFrame.

Jobs that write data use their own subdirectories under the `output` argument and leave its other contents untouched.
If `output` is omitted, they use a new directory under `spark.checkpoint.dir`.
"""
