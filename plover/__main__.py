"""Run one job from the command line and write its result as Parquet.

    python -m plover plans.warehouse:report_aid_by_town_job /data/tables /data/out/aid --master 'local[*]'
    spark-submit --py-files plover.zip plover/__main__.py plans.feed:feed_timeline_job /data/tables /data/out/tl

The job is named as ``module:function`` under the ``plover`` package; the function
takes ``(spark, base)`` and returns a DataFrame.
"""

from __future__ import annotations

import argparse
import importlib

from plover.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="plover", description="Run a plover job and write its result.")
    parser.add_argument("job", help="module:function under plover, e.g. plans.feed:feed_timeline_job")
    parser.add_argument("base", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("out", help="output folder for the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--mode", default="errorifexists", help="write mode for the output")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"plover.{module_name}"), func_name)
    spark = build_session(master=args.master, app_name=f"plover {args.job}")
    job(spark, args.base).write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
