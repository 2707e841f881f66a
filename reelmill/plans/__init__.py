"""Ready-to-run jobs. Each takes `(spark, data_dir)`, reads the Parquet tables in `data_dir` and returns a DataFrame.

Jobs that write output also take a target location, defaulting to a scratch directory, and return the data they wrote.
Where a job can be expressed in SQL, `sql/<job>.sql` holds the reference query that tests compare its result against.
"""
