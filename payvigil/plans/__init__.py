"""Built-in jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

A job selects the input tables and parameters, and delegates transformations to the operators.
Output tables go to a new directory under ``spark.checkpoint.dir``; the data directory is read-only.
Where a result can be specified exactly, a ``.sql`` file next to the job defines it.
"""
