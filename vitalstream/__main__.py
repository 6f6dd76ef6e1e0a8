"""Runs one job from the command line.

    python -m vitalstream boards.peak_alert_board /data/tables --out /data/out/board
    python -m vitalstream readings.alert_episodes /data/tables --show 20

The job is ``<module>.<function>`` of ``vitalstream.plans``; it reads the
stored tables under the given folder.  With ``--out`` the result is
written as Parquet to a new folder, otherwise its first rows are shown.
The session comes from ``SparkSession.builder`` as configured by
``spark-submit``; ``--local`` starts a local session instead.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from vitalstream.session import ensure_checkpoint_dir, local_session

PLAN_MODULES = [
    "boards", "changes", "early_warning", "history", "profiles", "readings", "sensors", "tables", "vitals", "wards"
]


def resolve(name: str):
    module_name, _, function_name = name.partition(".")
    if module_name not in PLAN_MODULES or not function_name:
        raise SystemExit(f"job must be <module>.<function> with module in {PLAN_MODULES}")
    module = importlib.import_module(f"vitalstream.plans.{module_name}")
    job = getattr(module, function_name, None)
    if job is None or function_name.startswith("_"):
        raise SystemExit(f"no job {function_name!r} in vitalstream.plans.{module_name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vitalstream", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. boards.peak_alert_board")
    parser.add_argument("tables", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--local", action="store_true", help="run on a local session")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = local_session() if args.local else SparkSession.builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    result = job(spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
