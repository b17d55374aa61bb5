"""Run one job over a table folder from the command line (works with spark-submit).

    spark-submit payrisk/cli.py reports.kpi_dashboard /data/payments --output /out/dashboard
    python -m payrisk.cli cases.sar_backlog /data/payments --param as_of=2024-01-30T12:30:00Z --show 5

The job is named `<module>.<function>` within `payrisk.plans`; parameters are
passed as `name=value` (numbers are converted). Without `--output` the result
is only counted, or shown with `--show`.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import sys

PLAN_MODULES = ("intake", "scoring", "reports", "cases", "gold", "monitors", "streams", "views", "privacy")


def resolve(job: str):
    module_name, _, function_name = job.partition(".")
    if module_name not in PLAN_MODULES or not function_name:
        raise SystemExit(f"unknown job {job!r}; use <module>.<function> with module one of {', '.join(PLAN_MODULES)}")
    module = importlib.import_module(f"payrisk.plans.{module_name}")
    fn = getattr(module, function_name, None)
    params = list(inspect.signature(fn).parameters) if callable(fn) else []
    if function_name.startswith("_") or params[:2] != ["spark", "base_dir"]:
        raise SystemExit(f"{job!r} is not a job taking (spark, base_dir)")
    return fn


def parse_params(pairs: list[str]) -> dict:
    params = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"parameter {pair!r} must look like name=value")
        try:
            params[name] = json.loads(value)
        except ValueError:
            params[name] = value
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="payrisk", description="Run a payrisk job over a table folder.")
    parser.add_argument("job", help="<module>.<function>, e.g. reports.kpi_dashboard")
    parser.add_argument("base_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    from payrisk.session import build_session

    fn = resolve(args.job)
    spark = build_session(app_name=f"payrisk {args.job}")
    result = fn(spark, args.base_dir, **parse_params(args.param))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(json.dumps({"job": args.job, "rows": result.count()}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
