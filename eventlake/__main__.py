"""Run one job from the command line: ``python -m eventlake JOB DATA_DIR [--out PATH] [--show N]``.

The result is written as Parquet to ``--out`` (a new folder) or shown on the console.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .plans import cells, families, files, flows, reports, streams, text, topics, typed, upkeep

MODULES = (flows, cells, text, files, topics, families, streams, typed, reports, upkeep)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventlake", description=__doc__)
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"eventlake-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
