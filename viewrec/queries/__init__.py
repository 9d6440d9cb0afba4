"""Predefined queries, each taking a SparkSession and a directory of Parquet source tables.

Queries run the operators and jobs with default settings. Job output is written to a new scratch directory;
call the job in `viewrec.plans` directly to use a persistent location. The `*_sql` modules contain the
equivalent DuckDB SQL, which the tests use as a reference.
"""
