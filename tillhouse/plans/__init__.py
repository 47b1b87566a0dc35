"""Warehouse jobs, organized by layer.

A module contains up to three kinds of function: transformations from DataFrames to a DataFrame; ``start_*`` jobs,
which take a ``Warehouse`` and return a running streaming query; and queries taking ``(spark, data_dir)``, which run
the jobs on a directory of input tables in a temporary warehouse and return the result.
"""
