"""Built-in jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write tables also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Pass the same ``out_dir`` again to update, resume or overwrite an earlier run.
"""
