"""Run one job from the command line.

    python -m tablespoon top_customers /data/delivery/2026-06-30 --show 10
    spark-submit --py-files tablespoon.zip tablespoon/__main__.py \
        report_pack /data/delivery/2026-06-30 --output /data/out/pack

The job reads the raw tables in FOLDER. With --output, its result is written
there as Parquet; otherwise the first --show rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from tablespoon import jobs
from tablespoon.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tablespoon", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding the raw tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"tablespoon-{args.job}")
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
