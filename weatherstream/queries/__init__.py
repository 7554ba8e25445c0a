"""Entry points for running every job and report on a recorded dataset.

Each query takes a SparkSession and the dataset directory, and returns a DataFrame. Jobs write
their output to a new directory under `spark.checkpoint.dir` and never modify the dataset.
"""
