"""Built-in jobs that run on a directory of input tables.

Each job is a function that takes a SparkSession and that directory and returns a DataFrame. All other
parameters have defaults. Jobs never modify their input. Jobs that persist tables write them to ``work_dir``,
by default a new directory under ``spark.checkpoint.dir``. When rerun with the same ``work_dir``, a job processes
only new input, or raises ``ChangedInputError`` if the input changed in a way it can't apply incrementally.
"""
