"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet dataset per table
(``station_reports.parquet``, ``layout_routes.parquet`` and so on). Jobs that
write (lakes, topics, streams) take their output folder as a keyword argument;
when it is not given they write under the session's checkpoint folder.
"""
