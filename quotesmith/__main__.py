"""Run one named query over a base folder and write its result as Parquet.

    python -m quotesmith <query> <base folder> <output folder> [--show N]

The output folder must not exist yet.  Jobs that keep state use the session's
``spark.checkpoint.dir`` (pass it with ``--conf`` to spark-submit).
"""

import argparse

from pyspark.sql import SparkSession

from quotesmith.plans import (
    api,
    board,
    current,
    details,
    feed,
    history,
    market,
    payloads,
    polls,
    prices,
    quality,
    rewrites,
    snapshots,
    statistics,
    streams,
    trends,
)

MODULES = (history, board, market, polls, prices, trends, quality, statistics, snapshots, current, feed, payloads, api, details, rewrites, streams)


def find_query(name: str):
    """The query function called ``name`` in the plan modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="quotesmith", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("base")
    parser.add_argument("output")
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"quotesmith-{args.query}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    result = find_query(args.query)(spark, args.base)
    result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        spark.read.parquet(args.output).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
