"""Command line: ``python -m fareflow <command> ...`` (also usable with spark-submit).

Commands:

* ``list``                                   the named jobs
* ``run JOB FOLDER [--out PATH] [--show N]`` run a named job over a folder of ride tables;
                                             write the result as Parquet or print rows
* ``compact ARCHIVE TARGET [--day D] [--files N] [--all]``
                                             nightly compaction (default day: yesterday, UTC)
* ``stream (--bootstrap HOST:PORT --topic T | --landed FOLDER) --archive PATH --metrics PATH
  --checkpoints PATH``                       the streaming pipeline: archive + metrics, until
                                             stopped (topic) or once over landed files
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from fareflow import jobs


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _session(master: str | None):
    from fareflow.session import build_session

    return build_session(master=master)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fareflow", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit or local)")
    commands = parser.add_subparsers(dest="command", required=True)

    commands.add_parser("list", help="list the named jobs")

    run = commands.add_parser("run", help="run a named job")
    run.add_argument("job", choices=_job_names())
    run.add_argument("folder", help="folder holding ride_messages, ride_archive, minute_metrics, metric_updates")
    run.add_argument("--out", help="write the result as Parquet to this path")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")

    compact = commands.add_parser("compact", help="compact archive days into a separate root")
    compact.add_argument("archive")
    compact.add_argument("target")
    compact.add_argument("--day", help="YYYY-MM-DD (default: yesterday in UTC)")
    compact.add_argument("--files", type=int, default=2)
    compact.add_argument("--all", action="store_true", help="compact every day")

    stream = commands.add_parser("stream", help="run the streaming pipeline until stopped")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--bootstrap", help="Kafka bootstrap servers")
    source.add_argument("--landed", help="replay landed message files once (backfill), then stop")
    stream.add_argument("--topic", default="rides")
    stream.add_argument("--archive", required=True)
    stream.add_argument("--metrics", required=True)
    stream.add_argument("--checkpoints", required=True)
    stream.add_argument("--strategy", default="upsert", choices=["upsert", "history", "complete"])
    stream.add_argument("--trigger", default="5 seconds")

    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(_job_names()))
        return 0

    spark = _session(args.master)
    if args.command == "run":
        result = getattr(jobs, args.job)(spark, args.folder)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "compact":
        from fareflow.plans import compaction

        if args.all:
            compaction.compact_all(spark, args.archive, args.target, args.files)
        else:
            day = args.day or (dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)).isoformat()
            compaction.compact_day(spark, args.archive, args.target, day, args.files)
    elif args.command == "stream":
        from fareflow.sources.topic import kafka_messages, landed_messages
        from fareflow.streaming import runs

        if args.landed:
            trigger = {"availableNow": True}
            messages = landed_messages(spark, args.landed, max_files_per_trigger=1)
        else:
            trigger = {"processingTime": args.trigger}
            messages = kafka_messages(spark, args.bootstrap, args.topic)
        queries = runs.start_fanout(
            messages,
            args.archive,
            args.metrics,
            args.checkpoints,
            strategy=args.strategy,
            archive_trigger=trigger,
            metrics_trigger=trigger,
            dedupe=bool(args.landed),
        )
        runs.supervise(spark, queries)
    return 0


if __name__ == "__main__":
    sys.exit(main())
