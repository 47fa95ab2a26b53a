"""Run a named query over a folder of tables, or a streaming job on a topic, from the command line.

    python -m shoplytics list
    python -m shoplytics run event_trends /data/shop --output /data/reports/event_trends
    python -m shoplytics run top_products /data/shop --show 20
    python -m shoplytics stream trends --brokers broker:9092 --topic events \\
        --checkpoint /data/jobs/trends --output /data/event_trends --trigger "10 seconds"

Without ``--output`` the result is shown; with it, the result is written as
Parquet (replacing what is there). A streaming job runs until it is stopped and
resumes from its checkpoint; ``--jdbc-url`` and ``--jdbc-table`` send its
batches to a database instead of a folder. Spark settings come from ``spark-submit``
or the environment, as for any PySpark application.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from shoplytics.plans import churn, events, history, streams
from shoplytics.sources.sinks import jdbc_writer
from shoplytics.sources.streams import read_file_stream, read_kafka_messages
from shoplytics.streaming import jobs

MODULES = (events, history, churn, streams)
STREAM_JOBS = {"events": jobs.console_events, "product-counts": jobs.running_product_counts,
               "trends": jobs.trend_snapshots, "funnel": jobs.funnel_snapshots}


def named_queries() -> dict:
    """Every public ``(spark, folder)`` query function of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            takes_folder = [p.name for p in params[:2]] == ["spark", "folder"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_folder and rest_optional and signature.return_annotation == "DataFrame":
                found[name] = fn
    return found


def run_stream(args: argparse.Namespace) -> int:
    """Start the chosen job and wait until it ends."""
    from shoplytics.session import build_session

    spark = build_session(f"shoplytics-{args.job}")
    messages = read_file_stream(spark, args.files) if args.files else read_kafka_messages(spark, args.brokers, args.topic)
    output = args.output
    if args.jdbc_url:
        properties = {}
        if args.jdbc_properties:
            with open(args.jdbc_properties, encoding="utf-8") as file:
                properties = json.load(file)
        output = jdbc_writer(args.jdbc_url, args.jdbc_table, properties)
    STREAM_JOBS[args.job](messages, args.checkpoint, output, trigger=args.trigger).awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shoplytics", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("folder", help="folder holding the <table>.parquet inputs")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    stream = sub.add_parser("stream", help="run a streaming job")
    stream.add_argument("job", choices=sorted(STREAM_JOBS))
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic", help="Kafka topic to read; needs --brokers")
    source.add_argument("--files", help="folder of stored messages to read as a stream instead")
    stream.add_argument("--brokers", help="Kafka brokers, as host:port,host:port")
    stream.add_argument("--checkpoint", required=True, help="folder from which a stopped job resumes")
    target = stream.add_mutually_exclusive_group(required=True)
    target.add_argument("--output", help="folder for the job's batches")
    target.add_argument("--jdbc-url", help="database for the job's batches; needs --jdbc-table")
    stream.add_argument("--jdbc-table")
    stream.add_argument("--jdbc-properties", help="JSON file with the database user, password and driver")
    stream.add_argument("--trigger", help="'available_now', 'once', or an interval such as '10 seconds'")
    args = parser.parse_args(argv)
    if args.command == "stream":
        if args.topic and not args.brokers:
            parser.error("--topic needs --brokers")
        if args.jdbc_url and not args.jdbc_table:
            parser.error("--jdbc-url needs --jdbc-table")
        return run_stream(args)

    queries = named_queries()
    if args.command == "list":
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see 'list'")

    from shoplytics.session import build_session

    spark = build_session(f"shoplytics-{args.query}")
    result = queries[args.query](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
