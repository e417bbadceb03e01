"""Command line: run one job over a log folder and write its result.

    python -m logweave list
    python -m logweave run top_urls_per_host --logs /data/logs --out /data/reports/top_urls

Results are written as Parquet (or ``--format json|csv``) to a new folder;
the command fails rather than replace an existing one.  The session comes
from ``spark-submit`` or, when run directly, a local session.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from logweave.plans import (accounts, clicks, delivery, game, geo, items, members, mobility, movement, players,
                            referrals, retail, sales, tracking, web, words)
from logweave.streaming import events as stream_events
from logweave.streaming import items as stream_items
from logweave.streaming import web as stream_web
from logweave.streaming import words as stream_words

_MODULES = (accounts, clicks, delivery, game, geo, items, members, mobility, movement, players, referrals, retail, sales,
            tracking, web, words, stream_events, stream_items, stream_web, stream_words)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<job>(spark, folder)`` function of the plans and streams, by job name."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("run_") and getattr(fn, "__module__", None) == module.__name__:
                found[name[len("run_"):]] = fn
    return dict(sorted(found.items()))


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logweave", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(jobs()))
    run.add_argument("--logs", required=True, help="folder holding the <table>.parquet files")
    run.add_argument("--out", required=True, help="new folder for the result")
    run.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in jobs():
            print(name)
        return 0
    spark = SparkSession.builder.appName(f"logweave-{args.job}").getOrCreate()
    result = jobs()[args.job](spark, args.logs)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)
    return 0
