"""Run one job from the command line.

    spark-submit -m hearthbook JOB TABLES_DIR [name=value ...] [--out PATH] [--show N]

Parameters are parsed as Python literals where possible (numbers, lists, booleans)
and as ISO dates for values like 2018-03-31; anything else stays text.  With
``--out`` the result is written there as Parquet, otherwise N rows are shown.
"""

from __future__ import annotations

import argparse
import ast
import datetime as dt

from pyspark.sql import SparkSession

from hearthbook import jobs
from hearthbook.session import apply_recommended_conf


def parse_value(text: str):
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        pass
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hearthbook")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("params", nargs="*", help="name=value")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job}")
    params = dict(p.split("=", 1) for p in args.params)
    spark = apply_recommended_conf(SparkSession.builder.appName(f"hearthbook-{args.job}").getOrCreate())
    result = job(spark, args.tables_dir, **{k: parse_value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
