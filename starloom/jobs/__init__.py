"""Runnable jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler calls.  They read the six bronze extracts (and, for the
loaders and streams, the landing area) from ``root`` and return a DataFrame; jobs that publish
tables also write them under the shared folder named by ``spark.checkpoint.dir``.
"""
