"""Ready-to-run queries: each takes a SparkSession and a directory of stored logs, and returns a DataFrame.

They run the analyses, jobs and models on the stored tables with the default rules. Streaming jobs are replayed
over the archived data. A query that writes output uses the ``output`` path if given, otherwise a new directory under
``spark.checkpoint.dir``.

Each query with an exact result is paired with equivalent DuckDB SQL, which the tests use as the reference.
"""
