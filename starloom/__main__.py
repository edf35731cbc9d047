"""Run one job over a folder of tables: ``python -m starloom JOB FOLDER [--out PATH] [--show N]``.

With ``--out`` the result is written as Parquet to PATH (which must not
exist yet); otherwise the first N rows are printed.  Run it through
``spark-submit`` on a cluster; the session comes from the launcher's settings.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from starloom.jobs import analysis, feeds, loads, matching, reports, weather
from starloom.streaming import jobs as streams

MODULES = (reports, analysis, feeds, weather, matching, loads, streams)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"starloom {args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
