"""Built-in queries over a dataset directory, each a function taking ``(spark, data_dir)``.

They run operators and jobs on the tables with default settings. Queries that write output use a new
directory under ``spark.checkpoint.dir`` and return the data read back from it.
"""
