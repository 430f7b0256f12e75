"""Runnable jobs: each takes a session and the folder holding the input tables
(``<root>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that store tables write under a fresh folder inside the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they stored, read back.
"""
