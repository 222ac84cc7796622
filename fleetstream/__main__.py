"""Run one job from the command line.

    python -m fleetstream usage.usage_stats_table /data/fleet --show 20
    python -m fleetstream locations.location_detailed /data/fleet --out /shared/out/detailed

The job is ``<module>.<function>`` of ``fleetstream.plans``; it receives the
session and the data folder. Its rows are shown, or written as Parquet to
``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from fleetstream.session import build_session, remove_work_dirs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fleetstream")
    parser.add_argument("job", help="<module>.<function> in fleetstream.plans, e.g. usage.usage_stats_table")
    parser.add_argument("data_dir", help="folder holding the log tables")
    parser.add_argument("--out", help="write the rows as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"fleetstream.plans.{module_name}"), function_name)
    spark = build_session(master=args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    remove_work_dirs(spark)


if __name__ == "__main__":
    main()
