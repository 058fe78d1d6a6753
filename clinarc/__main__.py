"""Command line: run one report over a folder of tables and write its result as Parquet.

    python -m clinarc JOB --tables /data/extracts --out /data/reports/JOB [--master local[8]]
    python -m clinarc --list

JOB is the name of a report function in :mod:`clinarc.plans` (for example
``audit_report`` or ``patient_lab_history``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clinarc.plans import claims, extracts, findings, labs, patients, population, streams, warehouse

PLAN_MODULES = (patients, claims, labs, warehouse, population, extracts, findings, streams)


def available_jobs() -> dict:
    """Report functions of the plan modules: public functions of (spark, root) returning a DataFrame."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            returns_frame = signature.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            optional_rest = all(
                p.default is not inspect.Parameter.empty for p in signature.parameters.values() if p.name not in ("spark", "root")
            )
            if params[:2] == ["spark", "root"] and returns_frame and optional_rest:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m clinarc", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="report to run")
    parser.add_argument("--tables", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="output folder (replaced)")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables or not args.out:
        parser.error("give a known JOB, --tables and --out")
    if spark is None:
        from clinarc.session import build_session

        spark = build_session(master=args.master, app_name=f"clinarc-{args.job}")
    jobs[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
