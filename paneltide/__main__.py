"""Command line: run a named query, the reduction job, the clustering stream or a compaction.

    python -m paneltide query tier_overview /data/emissions
    python -m paneltide reduce /data/raw/emissions.csv /data/reduced
    python -m paneltide stream --folder /data/topic --store /data/results --checkpoint /data/cp
    python -m paneltide publish /data/emissions/emission_panel.parquet --servers kafka:9092
    python -m paneltide compact /data/results upserts country,year

Spark settings (master, checkpoint folder, partitions) come from ``spark-submit`` or the
environment, as for any Spark application.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from paneltide.plans import profiling, raw, stored, streams, tiers, topic, trends

PLAN_MODULES = (tiers, profiling, raw, trends, stored, topic, streams)


def find_query(name: str):
    """The query function called ``name`` in one of the plan modules."""
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paneltide")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run a named query and show or save its result")
    q.add_argument("name")
    q.add_argument("data_dir")
    q.add_argument("--rows", type=int, default=20, help="rows to show")
    q.add_argument("--out", help="write the full result here as Parquet instead of showing it")
    r = sub.add_parser("reduce", help="reduce the raw wide CSV to the seven-column panel")
    r.add_argument("raw_path")
    r.add_argument("out_path")
    r.add_argument("--from-year", type=int, default=1900)
    r.add_argument("--to-year", type=int, default=2022)
    r.add_argument("--keep-aggregates", action="store_true", help="keep rows without a code")
    s = sub.add_parser("stream", help="run the clustering stream until stopped")
    s.add_argument("--servers", help="Kafka bootstrap servers")
    s.add_argument("--topic", default="emissions-topic")
    s.add_argument("--folder", help="folder of record files standing in for the topic")
    target = s.add_mutually_exclusive_group(required=True)
    target.add_argument("--store", help="Parquet folder for the result tables")
    target.add_argument("--jdbc", help="JDBC address of the database for the result tables")
    s.add_argument("--property", action="append", default=[], metavar="NAME=VALUE",
                   help="a property of the database connection, such as driver=org.postgresql.Driver")
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--trigger", default="15 seconds")
    s.add_argument("--max-records", type=int, help="most Kafka records in one micro-batch, to work off a backlog in steps")
    p = sub.add_parser("publish", help="publish every row of a Parquet table once, as JSON messages")
    p.add_argument("table_path")
    p.add_argument("--servers", help="Kafka bootstrap servers")
    p.add_argument("--topic", default="emissions-topic")
    p.add_argument("--folder", help="folder standing in for the topic")
    c = sub.add_parser("compact", help="snapshot the current rows of a stream's changed-row table")
    c.add_argument("store")
    c.add_argument("table")
    c.add_argument("keys", help="comma-separated key columns")
    i = sub.add_parser("index", help="copy a stored result table so that look-ups by country read little")
    i.add_argument("table_path")
    i.add_argument("out_path")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"paneltide-{args.command}").getOrCreate()
    if args.command == "query":
        df = find_query(args.name)(spark, args.data_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.rows, truncate=False)
    elif args.command == "reduce":
        _, summary = raw.run_reduction(
            spark, args.raw_path, args.out_path, args.from_year, args.to_year, not args.keep_aggregates
        )
        print(summary)
    elif args.command == "stream":
        from paneltide.sources.messages import topic_scan
        from paneltide.sources.results import JdbcResultStore, ParquetResultStore
        from paneltide.streaming.jobs import clustering_stream

        store = (JdbcResultStore(args.jdbc, dict(p.split("=", 1) for p in args.property)) if args.jdbc
                 else ParquetResultStore(args.store))
        records = topic_scan(spark, topic=args.topic, servers=args.servers, folder=args.folder,
                             max_offsets_per_trigger=args.max_records)
        query = clustering_stream(records, store, args.checkpoint, trigger=args.trigger)
        query.awaitTermination()
    elif args.command == "publish":
        from paneltide.sources.messages import json_encode, topic_publish

        topic_publish(json_encode(spark.read.parquet(args.table_path)), args.topic, args.servers, args.folder)
    elif args.command == "compact":
        from paneltide.sources.results import ParquetResultStore
        from paneltide.streaming.jobs import compact

        print(compact(spark, ParquetResultStore(args.store), args.table, args.keys.split(",")))
    elif args.command == "index":
        from paneltide.sources.results import write_lookup_copy

        write_lookup_copy(spark.read.parquet(args.table_path), args.out_path)


if __name__ == "__main__":
    main()
