"""Jobs: each reads exported tables from a data folder and returns a DataFrame.

Every job is a function ``(spark, data_dir, **parameters)``; the parameters
default to the values the daily reporting runs use. Where a job has a
reference SQL statement (DuckDB dialect, over views named like the tables),
it sits beside the job as a module constant ending in ``_SQL``.
"""
