"""Named queries that run each job or report against the tables in a data directory.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. The data
directory is read-only; jobs that write use a scratch directory and return the data they wrote.
"""
