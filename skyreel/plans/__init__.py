"""End-to-end jobs. Each reads its tables from a folder of Parquet tables, named as in
:mod:`skyreel.sources.tables`, and returns a DataFrame; jobs that publish tables write them
under the shared folder named by ``spark.checkpoint.dir``."""
