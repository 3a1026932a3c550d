"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files caremart.zip caremart/__main__.py <job> <base_dir> <out_path> [--param name=value ...]
    python -m caremart nightly_refresh /data/extracts /data/runs/2026-01-01

Jobs are the functions of ``caremart.jobs`` and ``caremart.streaming.jobs``;
``--param`` passes keyword arguments such as ``run_ts=2026-01-01T02:00:00``
or ``as_of=2025-12-31``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession


def _value(text: str):
    for parse in (dt.datetime.fromisoformat, dt.date.fromisoformat, int):
        try:
            return parse(text)
        except ValueError:
            continue
    return text


def main(argv: list[str] | None = None) -> None:
    from caremart import jobs
    from caremart.streaming import jobs as stream_jobs

    ap = argparse.ArgumentParser(prog="caremart")
    ap.add_argument("job")
    ap.add_argument("base_dir")
    ap.add_argument("out_path")
    ap.add_argument("--param", action="append", default=[])
    args = ap.parse_args(argv)
    fn = getattr(jobs, args.job, None) or getattr(stream_jobs, args.job, None)
    if fn is None or args.job.startswith("_"):
        raise SystemExit(f"unknown job {args.job}")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"caremart-{args.job}").getOrCreate()
    df = fn(spark, args.base_dir, **{k: _value(v) for k, v in params.items()})
    df.write.mode("errorifexists").parquet(args.out_path)


if __name__ == "__main__":
    main()
