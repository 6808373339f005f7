"""Runnable jobs over a dataset folder holding ``<table>.parquet`` files.

Each job takes a ``SparkSession`` and the folder, reads the tables it needs,
composes operators from :mod:`tidewater.operators` and returns a DataFrame.
Jobs that persist data write below the session's shared folder
(``spark.checkpoint.dir``), into a fresh sub-folder per run.
"""
