"""Run one job from the command line.

    python -m headwaylab list
    python -m headwaylab <job> <tables_dir> <output_path> [--csv] [--cores N] [--size-shuffles]

The job reads ``<tables_dir>/<table>.parquet`` and its result is written to
``<output_path>`` as parquet (or delimited text with ``--csv``).  Without a
running cluster a local session with ``--cores`` threads is used.  With
``--size-shuffles`` shuffle and split sizes are set from the input's size
first (see :func:`headwaylab.session.size_shuffles`).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from headwaylab.queries import cleaning, departures, effects, exports, payments, randomisation

MODULES = (cleaning, departures, effects, exports, payments, randomisation)


def jobs() -> dict[str, object]:
    """Every public job function of the query modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name.removesuffix("_query")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="headwaylab", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_path", nargs="?")
    parser.add_argument("--csv", action="store_true")
    parser.add_argument("--cores", type=int, default=8)
    parser.add_argument("--size-shuffles", action="store_true")
    args = parser.parse_args(argv)
    catalogue = jobs()
    if args.job == "list":
        for name in sorted(catalogue):
            doc = (inspect.getdoc(catalogue[name]) or "").splitlines()[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.job not in catalogue or not args.tables_dir or not args.output_path:
        parser.error("give a job from 'list', a tables folder and an output path")

    from pyspark.sql import SparkSession

    from headwaylab.session import input_bytes, local_session, size_shuffles
    from headwaylab.sources import write_delimited

    active = SparkSession.getActiveSession()
    spark = active if active is not None else local_session(args.cores)
    if args.size_shuffles:
        size_shuffles(spark, input_bytes(spark, args.tables_dir))
    result = catalogue[args.job](spark, args.tables_dir)
    if args.csv:
        write_delimited(result, args.output_path)
    else:
        result.write.parquet(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
