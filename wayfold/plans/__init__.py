"""Named jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that can be expressed in plain SQL have a matching ``*_SQL`` constant with an unoptimized
DuckDB reference query. It documents the job, and the tests compare the two results.
"""
