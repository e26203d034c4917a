"""Command line: run the change stream in production or development mode.

    python -m changelake --env prod --topic-path /data/topics/bus \\
        --topic fleetcdc.transit.bus_status --table /lake/bus_status \\
        --checkpoint /checkpoints/bus_status [--policy arrival] [--once]

    python -m changelake --env dev --topic-path /data/topics/bus --topic fleetcdc.transit.bus_status

``prod`` upserts every micro-batch into the lake table with a durable
checkpoint and a rejects folder; ``dev`` prints each micro-batch's
after-images to the console with no checkpoint. The session comes from
``spark-submit``; nothing here sets cluster options.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from changelake.spec import BUS_REPORTS
from changelake.sources.topic import TopicSource
from changelake.streaming.runner import preview_stream, stream_upsert

log = logging.getLogger("changelake")


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="changelake", description=__doc__.split("\n")[0])
    p.add_argument("--env", choices=("prod", "dev"), required=True)
    p.add_argument("--topic", action="append", required=True, help="topic to read (repeatable)")
    p.add_argument("--topic-path", help="folder of landed topic records (Parquet)")
    p.add_argument("--format", default="parquet", help="parquet, or kafka with --option kafka.bootstrap.servers=...")
    p.add_argument("--option", action="append", default=[], help="source option key=value (repeatable)")
    p.add_argument("--start", default="earliest", help="earliest or latest, for a query without a checkpoint")
    p.add_argument("--table", help="lake table folder (prod)")
    p.add_argument("--rejects", help="rejects folder (prod; default: <table>_rejects)")
    p.add_argument("--checkpoint", help="checkpoint folder on shared storage (prod)")
    p.add_argument("--policy", default="arrival", choices=("arrival", "event_time", "mirror"))
    p.add_argument("--name", default="lake_upsert")
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    p.add_argument("--max-files-per-trigger", type=int)
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"changelake-{args.env}").getOrCreate()
    source = TopicSource(
        path=args.topic_path,
        topics=tuple(args.topic),
        format=args.format,
        options=dict(o.split("=", 1) for o in args.option),
        start=args.start,
        max_files_per_trigger=args.max_files_per_trigger,
    )
    if args.env == "dev":
        q = preview_stream(spark, source, BUS_REPORTS)
    else:
        if not (args.table and args.checkpoint):
            raise SystemExit("--table and --checkpoint are required with --env prod")
        q = stream_upsert(
            spark, source, args.table, BUS_REPORTS, args.checkpoint, name=args.name,
            trigger={"availableNow": True} if args.once else None, policy=args.policy,
            rejects=args.rejects or f"{args.table.rstrip('/')}_rejects",
        )
    log.info("started %s query %s", args.env, q.id)
    q.awaitTermination()


if __name__ == "__main__":
    main()
