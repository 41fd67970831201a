"""skyreel: Spark-native batch analytics for daily weather-station summaries and film ratings.

Sub-packages:

* ``functions`` -- Column expressions (unit conversion, seasons, regions, event flags,
  rating text parsing) that stay inside whole-stage code generation.
* ``sources`` -- CSV and Parquet readers and writers.
* ``operators`` -- DataFrame-to-DataFrame analyses.
* ``plans`` -- end-to-end jobs that read named tables from a folder.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
