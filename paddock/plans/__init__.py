"""Whole jobs. Each takes ``(spark, root)``, reads its tables from the folder
``root`` and returns the job's result as a DataFrame."""
