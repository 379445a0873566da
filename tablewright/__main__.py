"""Command line: run jobs over goal exports, and build, refresh and share the warehouse.

    python -m tablewright list
    python -m tablewright run monthly_active_users /data/exports --output /data/reports/mau
    python -m tablewright run monthly_active_users table:exports
    python -m tablewright import /data/csv/2020-01 /data/staging/2020-01
    python -m tablewright warehouse /data/exports /data/warehouse/2019-12 --strict
    python -m tablewright refresh /data/staging/2020-01 /data/warehouse/2019-12 /data/warehouse/2020-01 --delivery 2020-01
    python -m tablewright delete-users /data/requests.csv /data/warehouse/2020-01 /data/warehouse/2020-01-erased

Spark settings come from ``spark-submit`` or the environment as usual; the
shared folder for intermediate tables is ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _jobs() -> dict:
    from tablewright.plans import queries

    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def list_jobs(args: argparse.Namespace) -> None:
    for name, fn in sorted(_jobs().items()):
        doc = (fn.__doc__ or "").strip().splitlines()
        print(f"{name:32s} {doc[0] if doc else ''}")


def run_job(args: argparse.Namespace) -> None:
    result = _jobs()[args.job](_session(args), args.source)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def import_csv(args: argparse.Namespace) -> None:
    from tablewright.plans.imports import import_csv_exports

    imported = import_csv_exports(_session(args), args.source, args.target, delivery=args.delivery)
    imported.read("report").orderBy("staging_table", "data_source").show(truncate=False)


def build(args: argparse.Namespace) -> None:
    from tablewright.plans.warehouse import build_warehouse

    checks, _ = build_warehouse(_session(args), args.source, target=args.target, strict=args.strict, delivery=args.delivery)
    _show_checks(checks)


def refresh(args: argparse.Namespace) -> None:
    from tablewright.plans.locations import open_run
    from tablewright.plans.refresh import cleaned_delivery, refresh_warehouse

    spark = _session(args)
    previous = _published(spark, args.previous)
    delivery = cleaned_delivery(open_run(spark, args.source, store=True))
    checks, _ = refresh_warehouse(spark, args.target, delivery, args.delivery, previous=previous, strict=args.strict)
    _show_checks(checks)


def delete(args: argparse.Namespace) -> None:
    from tablewright.plans.deletion import delete_users

    spark = _session(args)
    users = spark.read.schema("user_id string").csv(args.users)
    report, _ = delete_users(spark, args.target, _published(spark, args.previous), users)
    report.orderBy("table_name").show(truncate=False)


def _session(args: argparse.Namespace):
    from pyspark.sql import SparkSession

    return SparkSession.builder.appName(f"tablewright-{args.command}").getOrCreate()


def _published(spark, folder: str):
    from tablewright.sources.storage import open_set

    tables = open_set(spark, folder)
    if tables is None:
        raise SystemExit(f"no tables are published in {folder}")
    return tables


def _show_checks(checks) -> None:
    checks.orderBy("table_name", "check_name").show(40, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    def command(name: str, run, purpose: str, **arguments: str) -> argparse.ArgumentParser:
        added = sub.add_parser(name, help=purpose)
        added.set_defaults(run=run)
        for argument, meaning in arguments.items():
            added.add_argument(argument, help=meaning)
        return added

    source = "a folder of exports or staging tables, csv:FOLDER or table:DATABASE"
    command("list", list_jobs, "list the runnable jobs")
    run = command("run", run_job, "run one job", job="its name", source=source)
    run.add_argument("--output", help="write the result as Parquet here instead of printing it")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    imports = command("import", import_csv, "load CSV exports into staging tables", source="folder of CSV files", target="new folder")
    wh = command("warehouse", build, "build, check and publish the seventeen tables", source="folder of Parquet exports", target="new folder")
    new = command("refresh", refresh, "bring published tables up to date with a delivery", source=source, previous="folder of the last tables", target="new folder")
    command("delete-users", delete, "remove users from all published tables", users="CSV file of user ids, no header", previous="folder of the last tables", target="new folder")
    for added in (imports, wh):
        added.add_argument("--delivery", default="first", help="name of the delivery, kept with the tables")
    new.add_argument("--delivery", required=True, help="name of the delivery; one that the tables hold already changes nothing")
    for added in (wh, new):
        added.add_argument("--strict", action="store_true", help="publish nothing if any key check fails")
    args = parser.parse_args(argv)
    if args.command == "run" and args.job not in _jobs():
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from tablewright.plans.warehouse import KeyViolationError

    try:
        args.run(args)
    except KeyViolationError as exc:
        print(exc, file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
