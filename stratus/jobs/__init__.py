"""Runnable jobs over a folder of lakehouse tables.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds the landed bronze
lines and the tables earlier loads left, one Parquet dataset per table
(``bronze_lines.parquet``, ``stored_observations.parquet``, ...). A job returns
a DataFrame; jobs that write tables do so under a fresh folder of the cluster's
shared checkpoint location and return what they read back.
"""
