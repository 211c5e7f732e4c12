"""Run one job from the command line.

    python -m assay JOB DATA_DIR [--out PATH] [--rows N]

JOB is a job function of :mod:`assay.plans.pizza_jobs`, :mod:`assay.plans.posts` or
:mod:`assay.plans.quote_jobs` (for example ``cross_platform_totals`` or ``schedule_item_validation_run``);
DATA_DIR holds the input tables as ``<name>.parquet``.  The result is written as Parquet to PATH, or its first N rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from assay.plans import pizza_jobs, posts, quote_jobs
from assay.session import local_session


def jobs() -> dict[str, object]:
    found = {}
    for module in (pizza_jobs, posts, quote_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            takes_folder = list(sig.parameters)[:2] == ["spark", "data_dir"]
            public = not name.startswith("_")
            if public and fn.__module__ == module.__name__ and takes_folder and returns_frame:
                found[name] = fn
    return found


def main() -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m assay", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args()
    spark = local_session()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
