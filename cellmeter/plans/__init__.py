"""Predefined reports and job runs over a directory of input tables.

Every plan is a function of `(spark, data_dir)` that returns a DataFrame. A plan that runs a job
uses a new scratch directory and returns the output written there. Times and other options are
keyword arguments whose defaults match the December 2022 sample data.

A plan with an exact result has a `..._SQL` constant beside it that holds the equivalent DuckDB
query. The tests validate each plan against its reference query.
"""
