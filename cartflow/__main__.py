"""Run a cartflow job from the command line.

    python -m cartflow <job> <base_dir> [--out PATH] [--show N]

``job`` is any job of ``cartflow.plans`` (for example ``daily_stats``,
``land_purchase_events`` or ``daily_stats_stream``). The result is written as
Parquet to ``--out`` or, without it, its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from cartflow.plans import jobs, streams, tables, topic

_MODULES = (tables, topic, streams, jobs)


def job_names() -> list[str]:
    names = set()
    for module in _MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "base_dir"):
                    names.add(name)
    return sorted(names)


def find_job(name: str):
    for module in _MODULES:
        fn = getattr(module, name, None)
        if fn is not None and name in job_names():
            return fn
    raise SystemExit(f"unknown job {name!r}; jobs: {', '.join(job_names())}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cartflow", description="Run a cartflow job over a folder of tables.")
    parser.add_argument("job", help="job name, e.g. daily_stats")
    parser.add_argument("base_dir", help="folder holding purchase_events.parquet, purchase_records.parquet, ...")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cartflow-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = find_job(args.job)(spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
