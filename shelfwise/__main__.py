"""Run one named job from the command line.

    python -m shelfwise <job> <data_dir> [--out PATH] [--format parquet|csv] [--master URL]
    python -m shelfwise --list

Without ``--out`` the first rows are shown; with it the result is written to a
new folder (an existing path is never replaced).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters) == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shelfwise", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    names = job_names()
    if args.list:
        for name in names:
            print(f"{name:36s} {(getattr(jobs, name).__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in names or not args.data_dir:
        parser.error(f"give a job name and a data folder; jobs: {', '.join(names)}")

    spark = build_session(master=args.master, app_name=f"shelfwise-{args.job}")
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        if args.format == "csv":
            from .sources.files import write_csv
            write_csv(result, args.out)
        else:
            result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
