"""Command-line entry points, for ``spark-submit casewise/cli.py <job> ...`` or ``python -m casewise.cli``.

Jobs:

* ``reconcile-feeds NATIONAL GLOBAL OUTPUT`` — the daily report from two CSV feeds;
* ``reconcile-from-catalog JOB_NAME OUTPUT`` — the same report from catalog tables, appended as CSV;
* ``load-warehouse JOB_NAME TEMP_DIR GLOBAL URL`` — map and conform the global feed and append it over JDBC;
* ``upsert-uploads UPLOAD_FOLDER ROOT`` — apply newly arrived ``.csv`` files to the item store under ROOT;
* ``latest-by-province ROOT (--kafka SERVERS TOPIC | --stored FOLDER NAME)`` — bring the table of each
  province's newest report under ROOT up to date from the message topic;
* ``relay-topic ROOT --from FORMAT NAME=VALUE ... --to FORMAT NAME=VALUE ...`` — reshape every record that arrives on
  one topic and append it to another, until the file ``ROOT/stop`` exists.

``upsert-uploads`` and ``latest-by-province`` process what has arrived since their last run (their checkpoint is
under ROOT) and stop, so a scheduler can run them as often as it likes.
"""

from __future__ import annotations

import argparse
import json
import sys

from casewise.session import build_session


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="casewise")
    jobs = parser.add_subparsers(dest="job", required=True)

    daily = jobs.add_parser("reconcile-feeds", help="reconcile the national and global feeds into the daily report")
    daily.add_argument("national_path")
    daily.add_argument("global_path")
    daily.add_argument("output_path")
    daily.add_argument("--format", default="csv", help="input format of both feeds (csv, parquet, ...)")

    daily.add_argument("--table", help="catalog table that then shows the new report")

    cat = jobs.add_parser("reconcile-from-catalog", help="the report from catalog tables, appended as CSV")
    cat.add_argument("job_name")
    cat.add_argument("output_path")
    cat.add_argument("--database", default="feeds")
    cat.add_argument("--national-table", default="region_reports")
    cat.add_argument("--global-table", default="world_reports")

    wh = jobs.add_parser("load-warehouse", help="map, conform and append the global feed to a database table")
    wh.add_argument("job_name")
    wh.add_argument("temp_dir")
    wh.add_argument("global_path")
    wh.add_argument("url")
    wh.add_argument("--table", default="jh_table")
    wh.add_argument("--format", default="csv")
    wh.add_argument("--create", action="store_true", help="create the table first")
    up = jobs.add_parser("upsert-uploads", help="apply newly arrived .csv upload files to the item store")
    up.add_argument("upload_folder")
    up.add_argument("root")
    up.add_argument("--files-per-batch", type=int, default=None)

    lp = jobs.add_parser("latest-by-province", help="keep each province's newest report from the topic")
    lp.add_argument("root")
    source = lp.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    source.add_argument("--stored", nargs=2, metavar=("FOLDER", "NAME"))

    relay = jobs.add_parser("relay-topic", help="reshape records from one topic to another until told to stop")
    relay.add_argument("root")
    relay.add_argument("--from", dest="source", nargs="+", required=True, metavar=("FORMAT", "NAME=VALUE"))
    relay.add_argument("--to", dest="target", nargs="+", required=True, metavar=("FORMAT", "NAME=VALUE"))
    relay.add_argument("--interval", default="10 seconds", help="how often to look for new records")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark=None) -> dict:
    """Run one job; returns a small summary (also printed as JSON)."""
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = spark or build_session(app_name=f"casewise {args.job}")
    if args.job == "reconcile-feeds":
        from casewise.plans import reconcile

        reconcile.reconcile_feeds(spark, args.national_path, args.global_path, args.output_path, args.format, args.table)
        out = reconcile.report_output(spark, args.output_path)
        summary = {"job": args.job, "version": out.latest_version(), "folder": out.folder()}
    elif args.job == "reconcile-from-catalog":
        from casewise.plans import reconcile

        reconcile.reconcile_from_catalog(spark, args.job_name, args.database, args.output_path, args.national_table,
                                         args.global_table)
        summary = {"job": args.job_name, "output": args.output_path}
    elif args.job == "upsert-uploads":
        from casewise.streaming import uploads

        files = uploads.upload_folder_source(spark, args.upload_folder, files_per_batch=args.files_per_batch)
        store = uploads.file_upsert(files, args.root)
        summary = {"job": args.job, "items": store.count()}
    elif args.job == "relay-topic":
        from casewise.streaming import messages, topics

        (read, *given), (write, *wanted) = args.source, args.target
        records = topics.source(spark, read, dict(option.split("=", 1) for option in given))
        query = messages.relay(records, write, dict(option.split("=", 1) for option in wanted), f"{args.root}/checkpoint",
                               interval=args.interval)
        topics.run_until_signalled(query, spark, f"{args.root}/stop")
        summary = {"job": args.job, "batches": query.lastProgress["batchId"] + 1 if query.lastProgress else 0}
    elif args.job == "latest-by-province":
        from casewise.streaming import messages, topics

        if args.kafka:
            records = topics.kafka_source(spark, args.kafka[0], args.kafka[1])
        else:
            records = topics.stored_table_source(spark, args.stored[0], args.stored[1])
        table = messages.latest_by_province(records, f"{args.root}/table", f"{args.root}/checkpoint")
        summary = {"job": args.job, "provinces": table.count()}
    else:
        from casewise.plans import warehouse
        from casewise.sources import feeds

        if args.create:
            warehouse.create_warehouse_table(spark, args.url, args.table)
        world = feeds.read_feed(spark, args.global_path, feeds.GLOBAL_SCHEMA, args.format)
        _, lost = warehouse.load_warehouse_table(spark, world, args.temp_dir, args.job_name, args.url, args.table)
        summary = {"job": args.job_name, "lost_in_conversion": lost}
    print(json.dumps(summary))
    return summary


if __name__ == "__main__":
    main()
