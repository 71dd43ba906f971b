"""Runnable jobs: each takes ``(spark, root)``, reads the input tables under
the data folder ``root`` and returns its result as a DataFrame."""
