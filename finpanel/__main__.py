"""Batch runner: `python -m finpanel <command> --data DIR [options]`.

Commands
  build      build and publish the marts from the raw tables, run the checks
  refresh    rebuild everything from landed documents, run the checks
  check      compute and print the quality report
  load-raw   publish the raw Parquet inputs as tables of the raw namespace
  screen     screen the query log and write the verdicts as Parquet (--out)
  stream     keep the fact current from raw-fact files landing in --source
  reports    build the fact and store the dashboard reports from it
  sql TEXT   run one SELECT over the marts that `build` published
  show NAME  compute one query (see finpanel.jobs) and print --rows rows

Commands that run the checks print the report and exit with status 1 when a
check failed; nothing already published is rolled back.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from finpanel import jobs
from finpanel.operators.quality import QualityCheckFailed, enforce_quality
from finpanel.plans import warehouse as wh
from finpanel.plans.models import Models
from finpanel.plans.publishing import publish_reports
from finpanel.session import build_session, job_folder
from finpanel.sources.sinks import write_parquet
from finpanel.sources.tables import Inputs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="finpanel", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["build", "refresh", "check", "load-raw", "screen", "stream", "reports", "sql", "show"])
    parser.add_argument("name", nargs="?", help="query name for `show`, query text for `sql`")
    parser.add_argument("--data", required=True, help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--warehouse", help="root folder of published tables (default: under spark.checkpoint.dir)")
    parser.add_argument("--out", help="output folder for `screen`")
    parser.add_argument("--source", help="landing folder of raw-fact files for `stream`")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--margin", help="margin column of a report")
    parser.add_argument("--macro", help="macro measure of a report")
    parser.add_argument("--lo", type=int, help="first year of a report")
    parser.add_argument("--hi", type=int, help="last year of a report")
    parser.add_argument("--companies", nargs="+", help="company ids of a report")
    parser.add_argument("--master", help="Spark master, such as local[8]; default from the environment")
    args = parser.parse_args(argv)

    spark = build_session("finpanel", args.master)
    target = wh.Warehouse(args.warehouse) if args.warehouse else jobs.default_warehouse(spark, args.data)
    inputs = Inputs(spark, args.data)
    try:
        if args.command == "build":
            wh.build_warehouse(Models(inputs), target)
        elif args.command == "refresh":
            wh.full_refresh(inputs, target)
        elif args.command == "check":
            enforce_quality(jobs.quality_report(spark, args.data).collect())
        elif args.command == "load-raw":
            wh.load_raw_tables(spark, args.data, target).show()
        elif args.command == "screen":
            if not args.out:
                parser.error("screen needs --out")
            write_parquet(jobs.screen_sql_log(spark, args.data), args.out)
        elif args.command == "stream":
            from finpanel.streaming.fact_refresh import FactRefresh, refresh_available

            if not args.source:
                parser.error("stream needs --source")
            refresh = FactRefresh.for_source(job_folder(spark, "streams", "fact_refresh"), args.source)
            print(refresh_available(spark, args.source, inputs, refresh).count(), "fact rows")
        elif args.command == "reports":
            chosen = {k: getattr(args, k) for k in ("margin", "macro", "lo", "hi") if getattr(args, k) is not None}
            publish_reports(Models(inputs), target, **chosen).show()
        elif args.command == "sql":
            if not args.name:
                parser.error("sql needs a query text")
            jobs.adhoc_sql(spark, args.data, args.name, target).show(args.rows, truncate=False)
        elif args.command == "show":
            if not args.name or not hasattr(jobs, args.name):
                parser.error("show needs a query name from finpanel.jobs")
            job = getattr(jobs, args.name)
            chosen = {k: getattr(args, k) for k in ("margin", "macro", "lo", "hi", "companies") if getattr(args, k) is not None}
            if unknown := chosen.keys() - inspect.signature(job).parameters.keys():
                parser.error(f"{args.name} has no parameter {', '.join(sorted(unknown))}")
            job(spark, args.data, **chosen).show(args.rows, truncate=False)
    except QualityCheckFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
