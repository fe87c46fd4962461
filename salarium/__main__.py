"""Run one job from the command line.

    python -m salarium <job> <source folder> [--out <parquet folder>] [--show N]

The job's result is written as Parquet to ``--out`` or shown on the console.
"""

from __future__ import annotations

import argparse

from .plans import boards, evaluation, history, ingestion, modeling, reports, runlog, splits
from .session import build_session
from .streaming import jobs as streaming

MODULES = (ingestion, reports, splits, runlog, evaluation, history, modeling, boards, streaming)


def find_job(name: str):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="salarium")
    ap.add_argument("job")
    ap.add_argument("base_dir")
    ap.add_argument("--out")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--master")
    args = ap.parse_args(argv)
    spark = build_session(args.master)
    df = find_job(args.job)(spark, args.base_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
