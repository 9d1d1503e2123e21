"""Run one ready-made job, or the live job, from the command line.

    python -m bazaar <job> <tables_dir> [--out PATH] [--show N]
    python -m bazaar live <inbox> --root PATH [--every "5 seconds"]

``<job>`` is a function name of ``bazaar.plans.lines``, ``archive`` or
``snapshots`` (for example ``top_vertices``).  With ``--out`` the result is
written as Parquet to a folder that must not exist yet; otherwise its first
rows are printed.

``live`` runs window statistics and graph maintenance over the JSON text files
that land in ``<inbox>`` until it is interrupted.  All its state lives under
``--root``, from which it goes on when it is started again.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from bazaar.plans import archive, lines, snapshots
from bazaar.streaming.graph_job import PACE
from bazaar.streaming.live import LiveJob, run_live_job


def find_job(name: str):
    for module in (lines, archive, snapshots):
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m bazaar")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--root", help="where the live job keeps its state")
    parser.add_argument("--every", default=PACE["processingTime"], help="how often the live job updates the graph")
    args = parser.parse_args()
    if args.job == "live" and not args.root:
        parser.error("live needs --root")
    spark = SparkSession.builder.appName(f"bazaar-{args.job}").getOrCreate()
    if args.job == "live":
        run_live_job(LiveJob(spark, args.root), args.tables_dir, graph_trigger={"processingTime": args.every})
        return
    result = find_job(args.job)(spark, args.tables_dir)
    if args.out:
        # an existing folder is an error, never replaced
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
