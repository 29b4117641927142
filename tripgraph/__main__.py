"""Run one job from the command line and write its result.

    python -m tripgraph <job> <data_dir> <output> [--checkpoint-dir DIR]

``job`` is a job name from :mod:`tripgraph.plans` (for example
``station_traffic`` or ``shortest_paths``). Reports (``*_report``) are written
as one ordered UTF-8 text file; everything else as Parquet, the curated trips of
``ingest_rides`` by start date. ``trip_file_reports`` puts the lines it rejects,
with their reasons, into ``rejected_lines`` beside its reports. ``--files
TABLE=FOLDER`` first stores a folder of text files as a table of ``data_dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tripgraph.operators.curate import write_curated
from tripgraph.plans import deliveries, links, results, trips
from tripgraph.session import cut_lineage
from tripgraph.sources.lines import write_result_lines
from tripgraph.sources.text_tables import store_text_table

MODULES = [trips, links, deliveries, results]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        # Job modules also import operators, some of the same name.
        if callable(job) and not name.startswith("_") and job.__module__ == module.__name__:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tripgraph", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--checkpoint-dir", help="shared folder for iterative jobs, when the session names none")
    parser.add_argument("--files", action="append", default=[], metavar="TABLE=FOLDER", help="text files to store as a table first")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tripgraph-{args.job}").getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    for table, _, folder in (item.partition("=") for item in args.files):
        store_text_table(spark, table, folder, args.data_dir)
    job = find_job(args.job)
    if args.job == "trip_file_reports":
        result = cut_lineage(job(spark, args.data_dir, rejected_dir=f"{args.output}/rejected_lines"))
        for report in deliveries.TRIP_REPORTS:
            write_result_lines(result.filter(F.col("report") == report), f"{args.output}/{report}")
    elif args.job.endswith("_report"):
        write_result_lines(job(spark, args.data_dir), args.output)
    elif args.job == "ingest_rides":
        write_curated(job(spark, args.data_dir), args.output, replace=True)
    else:
        job(spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
