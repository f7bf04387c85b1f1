"""Built-in analyses. Each takes a Spark session and a folder of raw tables, and returns a DataFrame.

Analyses that write tables or models also take a `target` output folder, which defaults to
a new folder under `spark.checkpoint.dir`.
"""
