"""Command line: run one job over a folder of landed tables.

    python -m wattwise [JOB] [--data DIR] [--out DIR] [--show N]

JOB defaults to ``solve_single_battery_sites`` (with one battery at each
site, how much demand goes unserved?).  ``--data`` defaults to the
``WATTWISE_DATA_DIR`` environment variable, else ``./landed``.  With
``--out`` the result is written there as Parquet; otherwise the first rows
are shown.
"""

from __future__ import annotations

import argparse
import os

from wattwise.jobs import JOBS
from wattwise.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="wattwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", default="solve_single_battery_sites", choices=sorted(JOBS))
    parser.add_argument("--data", default=os.environ.get("WATTWISE_DATA_DIR", "landed"))
    parser.add_argument("--out", default=None)
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session()
    result = JOBS[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
