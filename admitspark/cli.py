"""Run a named job over a folder of tables and store its result.

    python -m admitspark course_statistics /data/2024 /data/out/course_statistics
    python -m admitspark placement_option /data/2024 /data/out/options --format csv

With the package on PYTHONPATH (or shipped with ``--py-files``), the same
module runs under ``spark-submit``.

Jobs are the functions of ``admitspark.plans`` that take (spark, folder).
"""

from __future__ import annotations

import argparse
import inspect

from admitspark.plans import admissions, exports, ingestion, integrity, streams
from admitspark.session import build_session
from admitspark.sources.csv import csv_sink


def jobs() -> dict:
    """Every job of ``admitspark.plans`` taking (spark, folder), by name."""
    found = {}
    for module in (admissions, ingestion, streams, integrity, exports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = [p for p in inspect.signature(fn).parameters.values()
                      if p.default is inspect.Parameter.empty]
            if [p.name for p in params] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"admitspark-{args.job}")
    result = available[args.job](spark, args.tables)
    if args.format == "csv":
        csv_sink(result, args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
