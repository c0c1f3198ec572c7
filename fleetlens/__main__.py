"""Command line: ``python -m fleetlens JOB DATA_DIR [--out PATH] [--show N]``.

Runs one named job over the Parquet tables in DATA_DIR, then writes the result as Parquet to a
new folder ``--out`` or prints its first rows.  ``python -m fleetlens --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import sys

from fleetlens.plans.catalog import JOBS
from fleetlens.session import local_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--cores", type=int, default=8)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = local_session(args.cores)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
