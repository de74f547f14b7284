"""Spark jobs built from the operators.

``phases`` defines the six pipeline steps from CSV files to reports, and ``run`` chains them. The other modules define
jobs over the fleet's Parquet tables. Each job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs
that also write tables take an ``out_dir``, which defaults to a new directory under the cluster's shared directory.

Each ``<jobs>_sql`` module contains plain DuckDB reference queries that the tests compare those jobs' results against.
"""
