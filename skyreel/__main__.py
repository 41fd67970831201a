"""Run one job from the command line and store its result as Parquet.

    python -m skyreel --list
    python -m skyreel region_season_temperature /data/tables /data/out/region_season
    python -m skyreel station-folder /data/gsod/2024 /data/out/report

``station-folder`` goes from a folder of station CSV files to the five tables of the weather report.

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings
(master, ``spark.checkpoint.dir``, memory) apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from skyreel.plans import file_jobs, film_jobs, weather_jobs


def available_jobs() -> dict:
    """Every public job of (spark, tables_dir) in the plans modules, by name."""
    jobs = {}
    for module in (weather_jobs, film_jobs, file_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and len(params) == 2:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its result; returns the exit status."""
    parser = argparse.ArgumentParser(prog="python -m skyreel", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the Parquet tables (or the station CSV files)")
    parser.add_argument("output_dir", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.tables_dir and args.output_dir):
        parser.error("job, tables_dir and output_dir are required")
    from_folder = args.job == "station-folder"
    if not from_folder and args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"skyreel-{args.job}").getOrCreate()
    if from_folder:
        file_jobs.station_folder_weather_report(spark, args.tables_dir, args.output_dir)
        return 0
    jobs[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
