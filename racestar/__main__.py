"""Command line: ``python -m racestar <command>``.

  refresh  --results R --countries C --root DIR   rebuild bronze, silver, gold and views
  query    NAME --folder DIR [--output PATH]      run one query over a folder of tables
  ingest   --landing DIR --state DIR              load pending delivered files, then stop
"""

from __future__ import annotations

import argparse
import sys

from racestar.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="racestar")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the cluster's")
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="full refresh of the warehouse")
    refresh.add_argument("--results", required=True)
    refresh.add_argument("--countries", required=True)
    refresh.add_argument("--root", required=True, help="warehouse folder (shared storage)")

    query = sub.add_parser("query", help="run one query")
    query.add_argument("name")
    query.add_argument("--folder", required=True, help="folder with race_results, country_codes, result_feed")
    query.add_argument("--output", help="write the result as Parquet here instead of printing it")

    ingest = sub.add_parser("ingest", help="incremental load of delivered files")
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--state", required=True)

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "refresh":
        from racestar.plans.pipeline import RacePipeline

        RacePipeline(spark, args.results, args.countries, args.root).full_refresh().show(truncate=False)
    elif args.command == "query":
        from racestar.plans import queries

        fn = getattr(queries, args.name, None)
        if fn is None or args.name.startswith("_"):
            parser.error(f"unknown query {args.name}")
        df = fn(spark, args.folder)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(50, truncate=False)
    else:
        from racestar.streaming.feed import FeedJobs, FeedPaths

        table = FeedJobs(spark, FeedPaths(args.landing, args.state)).ingest()
        print(f"streaming table rows: {table.count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
