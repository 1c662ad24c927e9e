"""Run one job from the command line and store or show its result.

    python -m tremorlens event_attention_spike /data/landed --show 20
    spark-submit --py-files tremorlens.zip tremorlens/__main__.py event_attention_spike /data/landed --out /data/out/mart

The job's rows are written as Parquet to ``--out`` (which must not exist) or
printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tremorlens.jobs import analysis, attention, dumps, feeds, models, quality, series

MODULES = (attention, models, dumps, feeds, series, quality, analysis)


def available_jobs() -> dict:
    """Public functions of the job modules that take (spark, root, ...)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tremorlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="folder holding the landed tables")
    target = parser.add_mutually_exclusive_group()
    target.add_argument("--out", help="write the result here as Parquet")
    target.add_argument("--show", type=int, default=20, help="print this many rows (default 20)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tremorlens-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
