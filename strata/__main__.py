"""Command line: run a load or a job, for example from ``spark-submit``.

    python -m strata load --mode historico --landing <folder> --root <warehouse folder>
    python -m strata load --mode incremental --as-of 2025-06-30 --landing <folder> --root <warehouse folder>
    python -m strata load --mode historico --in-person Presencial.csv --online online/ --lines tiendas/ --root <warehouse folder>
    python -m strata undo --root <warehouse folder>
    python -m strata job monthly_sales_report --landing <folder> --output <parquet folder>
"""

from __future__ import annotations

import argparse
import inspect
import sys

from strata.operators.columns import parse_as_of
from strata.plans import jobs, loads
from strata.session import build_session
from strata.sinks.warehouse import Warehouse
from strata.sources.landing import RawSources


def _job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters) == ["spark", "folder"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="run a full or incremental load and print the monthly report")
    load.add_argument("--mode", default="incremental", help="historico or incremental")
    load.add_argument("--as-of", default=loads.DEFAULT_AS_OF, help="reference date yyyy-MM-dd")
    load.add_argument("--landing", help="folder with the landing tables; or name the delivered files instead:")
    load.add_argument("--in-person", help="purchase file delimited by ';'")
    load.add_argument("--online", help="JSON files of online purchases")
    load.add_argument("--lines", help="line files, one per store, delimited by '|'")
    load.add_argument("--root", required=True, help="warehouse folder every executor can reach")
    load.add_argument("--database", default="strata")
    undo = sub.add_parser("undo", help="put every table back to what it held before the last load")
    undo.add_argument("--root", required=True)
    undo.add_argument("--database", default="strata")
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name", choices=_job_names())
    job.add_argument("--landing", required=True)
    job.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    if args.command == "load":
        # Fail on a bad mode or date before any Spark work starts.
        loads.parse_mode(args.mode)
        parse_as_of(args.as_of)
        files = (args.in_person, args.online, args.lines)
        if bool(args.landing) == any(files) or any(files) != all(files):
            parser.error("give either --landing or all of --in-person, --online and --lines")
    spark = build_session()
    if args.command == "load":
        wh = Warehouse(spark, args.root, args.database)
        sources = RawSources.from_dir(spark, args.landing) if args.landing else RawSources.from_files(spark, *files)
        report = loads.run_load(wh, sources, args.mode, args.as_of)
        report.show(200, truncate=False)
    elif args.command == "undo":
        Warehouse(spark, args.root, args.database).roll_back()
    else:
        getattr(jobs, args.name)(spark, args.landing).write.mode("overwrite").parquet(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
