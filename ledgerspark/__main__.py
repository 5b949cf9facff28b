"""Run one report from the command line and write its result.

    python -m ledgerspark <report> <tables_dir> <out_path> [--format parquet] [--as-of 2026-11-15]
    python -m ledgerspark --list

The Spark session comes from the environment (spark-submit settings or a local master);
`spark.checkpoint.dir` names the shared folder for jobs that keep state.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerspark import jobs
from ledgerspark.session import get_session
from ledgerspark.sources.reports import write_report

HELPERS = {"lookups", "flat_pages", "ledger_of", "params_of", "resolve_as_of", "end_of_day"}


def reports() -> dict:
    """Every job taking (spark, tables_dir, ...) by name."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in HELPERS:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerspark", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "orc", "json", "csv"])
    parser.add_argument("--as-of", dest="as_of", help="reporting date (ISO); default from ledgerspark.as_of")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    available = reports()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not (args.report and args.tables_dir and args.out_path) or args.report not in available:
        parser.print_usage(sys.stderr)
        return 2
    spark = get_session(f"ledgerspark-{args.report}")
    if args.as_of:
        spark.conf.set(jobs.AS_OF_SETTING, args.as_of)
    df = available[args.report](spark, args.tables_dir)
    write_report(df, args.out_path, args.format, sort_by=["ledger_id"] if "ledger_id" in df.columns else None)
    return 0


if __name__ == "__main__":
    sys.exit(main())
