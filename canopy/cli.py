"""Run one job from the command line and write its answer as Parquet.

    python -m canopy.cli JOB SOURCE_DIR OUTPUT_DIR [--master local[8]]
    spark-submit --py-files canopy.zip canopy/cli.py JOB SOURCE_DIR OUTPUT_DIR

JOB is a function name of ``canopy.jobs`` (for example rank_value,
full_rebuild, merge_loss_revisions); SOURCE_DIR holds the delivered tables.
"""

from __future__ import annotations

import argparse

from canopy import jobs
from canopy.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="canopy")
    parser.add_argument("job", help="job name, e.g. rank_value")
    parser.add_argument("source_dir", help="folder with <table>.parquet inputs")
    parser.add_argument("output_dir", help="where the answer is written as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(master=args.master)
    job(spark, args.source_dir).write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
