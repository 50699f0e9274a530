"""Command line for the named jobs, the consumer and the publisher.

    python -m linkflow list
    python -m linkflow run stats_page --data DIR [--param limit=50] [--out DIR] [--show N]
    python -m linkflow consume --out ROOT (--bootstrap HOST:PORT | --folder DIR)
                               [--starting-offsets latest] [--trigger "5 seconds"] [--once]
    python -m linkflow publish --data DIR (--bootstrap HOST:PORT | --folder DIR)
"""

from __future__ import annotations

import argparse
import inspect
import sys

from linkflow.plans import batch, streaming
from linkflow.session import build_session


def jobs() -> dict:
    """Every named job, batch and streaming, by name."""
    found = {}
    for module in (batch, streaming):
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_")
                    and getattr(fn, "__module__", "") == module.__name__):
                found[name] = fn
    return found


def _parse_params(fn, pairs: list[str]) -> dict:
    """Turn ``key=value`` pairs into keyword arguments typed like the defaults."""
    signature = inspect.signature(fn)
    params = {}
    for pair in pairs:
        key, _, raw = pair.partition("=")
        if key not in signature.parameters or key in ("spark", "data_dir"):
            raise SystemExit(f"unknown parameter {key!r} for this job")
        default = signature.parameters[key].default
        if isinstance(default, bool):
            params[key] = raw.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            params[key] = int(raw)
        elif isinstance(default, float):
            params[key] = float(raw)
        else:
            params[key] = raw
    return params


def _source(spark, args):
    from linkflow.sources.topic import read_topic_stream

    if args.bootstrap:
        return read_topic_stream(spark, bootstrap_servers=args.bootstrap, topic=args.topic,
                                 starting_offsets=args.starting_offsets)
    return read_topic_stream(spark, folder=args.folder)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linkflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")

    run = sub.add_parser("run", help="run one named job over a table folder")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the stored tables")
    run.add_argument("--param", action="append", default=[], help="job parameter key=value")
    run.add_argument("--out", help="write the result here as Parquet (a new path) "
                     "instead of showing it")
    run.add_argument("--show", type=int, default=20, help="rows to show")

    consume = sub.add_parser("consume", help="run the streaming consumer")
    consume.add_argument("--out", required=True, help="root folder for tables and checkpoints")
    consume.add_argument("--bootstrap", help="Kafka bootstrap servers")
    consume.add_argument("--folder", help="message folder to watch instead of Kafka")
    consume.add_argument("--topic", default="vehicle_positions")
    consume.add_argument("--starting-offsets", default="latest")
    consume.add_argument("--trigger", default="5 seconds", help="processing-time interval")
    consume.add_argument("--once", action="store_true", help="drain what is there and stop")
    consume.add_argument("--no-console", action="store_true")

    publish = sub.add_parser("publish", help="publish moving trajectory rows as messages")
    publish.add_argument("--data", required=True, help="folder holding the trajectories table")
    publish.add_argument("--bootstrap", help="Kafka bootstrap servers")
    publish.add_argument("--folder", help="message folder to write instead of Kafka")
    publish.add_argument("--topic", default="vehicle_positions")

    for p in (run, consume, publish):
        p.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0

    if args.command in ("consume", "publish") and bool(args.bootstrap) == bool(args.folder):
        parser.error("give exactly one of --bootstrap and --folder")
    spark = build_session(args.master)

    if args.command == "run":
        available = jobs()
        if args.job not in available:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        fn = available[args.job]
        result = fn(spark, args.data, **_parse_params(fn, args.param))
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
        return 0

    if args.command == "consume":
        from linkflow.streaming.consumer import ConsumerPaths, run_consumer

        trigger = {"availableNow": True} if args.once else {"processingTime": args.trigger}
        run_consumer(spark, _source(spark, args), ConsumerPaths(args.out), trigger,
                     console=not args.no_console)
        return 0

    from linkflow.sources.tables import read_table
    from linkflow.streaming.replay import publish_positions

    publish_positions(read_table(spark, args.data, "trajectories"), folder=args.folder,
                      bootstrap_servers=args.bootstrap, topic=args.topic)
    return 0


if __name__ == "__main__":
    sys.exit(main())
