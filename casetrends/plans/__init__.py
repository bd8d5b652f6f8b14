"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

A query passes the directory's tables to the library's reports, models and jobs. Queries that write
output use a new directory under ``spark.checkpoint.dir``; call the job directly to set the path.
Where possible, ``sql/MODULE/NAME.sql`` holds an equivalent DuckDB query; tests compare the results.
"""
