"""Run one job from the command line and store its result as Parquet.

    python -m chartflow <job> <data_dir> <output_dir> [--master local[8]]

``<job>`` is a function name of ``chartflow.jobs`` (for example
``count_by_artist`` or ``daily_chart_load``); ``<data_dir>`` holds the
tables as ``<table>.parquet``.
"""

from __future__ import annotations

import argparse

from chartflow import jobs
from chartflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chartflow", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--master")
    parser.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    job(spark, args.data_dir).write.mode("errorifexists").parquet(args.output_dir)
    spark.stop()


if __name__ == "__main__":
    main()
