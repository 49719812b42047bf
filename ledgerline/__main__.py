"""Run one job over a data folder and write its result.

    python -m ledgerline <job> <data_dir> <output> [--format parquet|csv|json] [--master local[*]]

``<job>`` is any job of ``ledgerline.jobs`` (``python -m ledgerline --list``
lists them). The result is written to ``<output>`` with Spark's writer.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerline import jobs
from ledgerline.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or name in ("on_books", "new_work_dir", "new_run_id",
                                                                "write_version", "read_books"):
            continue
        params = list(inspect.signature(fn, follow_wrapped=False).parameters)
        if params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir or not args.output:
        parser.error("give a known job, a data folder and an output path")
    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.data_dir)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
