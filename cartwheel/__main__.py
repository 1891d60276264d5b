"""Command line: run a cartwheel job with spark-submit or ``python -m cartwheel``.

    spark-submit cartwheel/__main__.py refresh  <source folder> [--out DIR] [--snapshot DATE]
    spark-submit cartwheel/__main__.py run <job> <source folder> --out DIR

``refresh`` runs the whole batch refresh (marts, forecast, churn, profitability
files) and prints one status line per step.  ``run`` executes one job of
``cartwheel.plans`` (for example ``marts.monthly_revenue``) and writes its
rows as Parquet to ``--out``.  Cluster settings (master, memory, checkpoint
folder) come from spark-submit as usual.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark import SparkConf
from pyspark.sql import SparkSession

from cartwheel.operators.rfm import DEFAULT_SNAPSHOT
from cartwheel.sources.sinks import write_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartwheel")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="publish marts, then forecast, churn and profitability")
    refresh.add_argument("source")
    refresh.add_argument("--out", default=None)
    refresh.add_argument("--snapshot", default=DEFAULT_SNAPSHOT, help="date as of which customers are judged")
    run = sub.add_parser("run", help="run one job, e.g. marts.monthly_revenue")
    run.add_argument("job")
    run.add_argument("source")
    run.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    conf = SparkConf()
    if not conf.contains("spark.ui.enabled"):
        # Batch runs need no web UI; pass --conf spark.ui.enabled=true to get one.
        conf.set("spark.ui.enabled", "false")
    spark = SparkSession.builder.config(conf=conf).appName(f"cartwheel-{args.command}").getOrCreate()
    if args.command == "refresh":
        from cartwheel.plans.batch import end_to_end_refresh

        steps = end_to_end_refresh(spark, args.source, args.out, args.snapshot).collect()
        for row in steps:
            print(f"{row.position} {row.step} {row.status}")
        return 0 if all(r.status == "ok" for r in steps) else 1
    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"cartwheel.plans.{module_name}"), func_name)
    rows = write_table(job(spark, args.source), args.out)
    print(f"{args.job}: {rows} rows written to {args.out}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
