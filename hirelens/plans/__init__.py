"""Whole jobs, and one entry function per report taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the stored tables as ``<table>.parquet``.
Entry functions return lazy DataFrames; jobs that write files take their
output folders as arguments.
"""
