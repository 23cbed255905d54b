"""Run one job from the command line and write its result.

    spark-submit --py-files ghgspark.zip -m ghgspark compare_sectors /data/tables /data/out/compare_sectors
    python -m ghgspark --list

The job name is any ``<name>_job`` of the plan modules; its result is
written to the output folder as Parquet (or CSV with ``--format csv``).
"""

from __future__ import annotations

import argparse
import sys

from ghgspark.plans import audits, comparison, dashboard, ingest, normalization, reconciliation

PLAN_MODULES = (audits, comparison, normalization, reconciliation, dashboard, ingest)


def available_jobs() -> dict:
    jobs = {}
    for module in PLAN_MODULES:
        for name in dir(module):
            if name.endswith("_job"):
                jobs[name[: -len("_job")]] = getattr(module, name)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ghgspark", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. compare_sectors")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet for each input table")
    parser.add_argument("out", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables or not args.out:
        parser.error("give a known job, a tables folder and an output folder")

    from ghgspark.session import build_session

    spark = build_session()
    result = jobs[args.job](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
