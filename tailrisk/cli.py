"""Command line: run a named job over a tables folder, a report over the fact
that a warehouse has published, or one incremental refresh over landing folders.

    python -m tailrisk list
    python -m tailrisk run var_fact /data/landed --output /data/out/var_fact
    python -m tailrisk run current_var /data/landed --show 20
    python -m tailrisk report current_var /warehouse/fx --show 20
    python -m tailrisk refresh --rates '/landing/fx_rates/*/*.json' \\
        --positions /landing/positions --warehouse /warehouse/fx
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tailrisk.plans import audit_jobs, file_jobs, ingest_jobs, report_jobs, risk_jobs
from tailrisk.streaming.refresh import published_fact, refresh

Job = Callable[[SparkSession, str], DataFrame]


def _is_job(fn: object) -> bool:
    """A function whose first parameters are (spark, tables_dir) and whose
    other parameters all have defaults."""
    try:
        params = list(inspect.signature(fn).parameters.values())
    except (TypeError, ValueError):
        return False
    names = [p.name for p in params[:2]]
    return names == ["spark", "tables_dir"] and all(
        p.default is not inspect.Parameter.empty for p in params[2:])


def named_jobs() -> dict[str, Job]:
    """Every job of the form ``job(spark, tables_dir) -> DataFrame``."""
    jobs: dict[str, Job] = {}
    for module in (audit_jobs, report_jobs, risk_jobs, ingest_jobs, file_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if (not name.startswith("_") and inspect.isfunction(fn)
                    and fn.__module__ == module.__name__ and _is_job(fn)):
                jobs[name] = fn
    # The streaming forms replace the batch forms of the same name.
    for name in ("stage_rate_bars", "upsert_rate_bars", "upsert_positions"):
        jobs[name] = getattr(ingest_jobs, name)
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tailrisk")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run a named job over a tables folder")
    run.add_argument("job")
    run.add_argument("tables_dir")
    report = sub.add_parser("report", help="run a report over a warehouse's published fact")
    report.add_argument("job")
    report.add_argument("warehouse")
    for command in (run, report):
        command.add_argument("--output", help="write the result as Parquet here")
        command.add_argument("--show", type=int, default=0, help="print this many rows")
    ref = sub.add_parser("refresh", help="one incremental run from landed files")
    ref.add_argument("--rates", required=True)
    ref.add_argument("--positions", required=True)
    ref.add_argument("--warehouse", required=True)
    ref.add_argument("--format", default="json", choices=("json", "table"))
    ref.add_argument("--start", default="2025-01-01")
    ref.add_argument("--desk-keyed", action="store_true",
                     help="keep current positions per date, pair and desk")
    ref.add_argument("--max-files-per-trigger", type=int, default=None,
                     help="split a large backlog into micro-batches of this many files")
    args = parser.parse_args(argv)

    jobs = named_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if spark is None:
        from tailrisk.session import build_session
        spark = build_session(app_name=f"tailrisk-{args.command}")
    if args.command in ("run", "report"):
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        if args.command == "run":
            df = jobs[args.job](spark, args.tables_dir)
        elif "fact" in inspect.signature(jobs[args.job]).parameters:
            df = jobs[args.job](spark, "", fact=published_fact(spark, args.warehouse))
        else:
            parser.error(f"{args.job!r} does not report on the fact")
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        if args.show:
            df.show(args.show, truncate=False)
        if not args.output and not args.show:
            print(df.count())
        return 0
    counts = refresh(spark, args.rates, args.positions, args.warehouse, fmt=args.format,
                     start=args.start, desk_keyed=args.desk_keyed,
                     max_files_per_trigger=args.max_files_per_trigger)
    print(json.dumps(counts))
    return 0
