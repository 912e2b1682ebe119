"""Predefined jobs for the tables in ``solerow.sources.catalog``.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write also
take an output ``folder``, which defaults to a new directory under ``spark.checkpoint.dir``. Jobs
expressible in plain SQL have a DuckDB reference query in ``sql/<job>.sql``, and the tests compare
the two results.
"""
