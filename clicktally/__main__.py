"""Run one job from the command line and write its result.

    python -m clicktally daily_counters /data/clickstats /data/out/daily_counters
    python -m clicktally --list

The job reads the service's Parquet tables from the folder and its result is
written as Parquet (``--format`` picks another Spark writer format).
"""

from __future__ import annotations

import argparse
import sys

from clicktally.plans import analysis_jobs, log_jobs, quality_jobs, store_jobs, topic_jobs
from clicktally.session import build_session

JOB_MODULES = (log_jobs, topic_jobs, store_jobs, quality_jobs, analysis_jobs)
# Helpers in the job modules that are not jobs themselves.
NOT_JOBS = {"parsed_log", "log_clicks", "line_clicks", "topic_records", "parsed_lines", "counters_of_records"}


def available_jobs() -> dict:
    jobs = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and name not in NOT_JOBS
                    and getattr(fn, "__module__", "") == module.__name__):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clicktally", description="Run a clicktally job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("out", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--key-file", help="file with the secret key, for pseudonymous_clicks")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.folder and args.out):
        parser.error("job, folder and out are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}; see --list")
    spark = build_session(f"clicktally-{args.job}")
    options = {}
    if args.key_file:
        with open(args.key_file, "rb") as file:
            options["key"] = file.read()
    jobs[args.job](spark, args.folder, **options).write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
