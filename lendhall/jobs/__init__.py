"""Job entry points. Each takes a Spark session and a data directory, and returns its result.

``data_dir`` contains the request feeds as ``NAME.parquet``, and the five tables either in the same
format or as a saved library. A job that modifies the library saves it in ``library_dir`` and resumes
from the latest snapshot there, so reruns are idempotent. It returns all outcomes recorded in that
directory. If no output directory is given, a job writes to a new one under
``spark.checkpoint.dir``.
"""
