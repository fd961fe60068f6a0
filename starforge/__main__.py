"""Run one job from the command line.

    python -m starforge <job> <data_dir> [--out PATH] [--format parquet|csv] [--show N]

The job's result is written to ``--out`` (Parquet by default) or, without it,
its first rows are printed. ``python -m starforge --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starforge import jobs
from starforge.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starforge", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job from --list and the folder of the landed tables")
    spark = build_session(f"starforge-{args.job}")
    df = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            from starforge.sources.csv import WRITE_OPTIONS
            writer.options(**WRITE_OPTIONS).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
