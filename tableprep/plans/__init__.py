"""Batch jobs for the shop dataset, composed from the operators.

Each job takes a SparkSession and the raw table directory, and returns a DataFrame. Jobs that write tables also
take an ``output_dir``, used as a ``TableStore``; it defaults to a new directory under ``spark.checkpoint.dir``.
One job's output directory can be the next job's input.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries, which the tests use as a reference.
"""
