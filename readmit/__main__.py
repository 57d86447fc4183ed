"""Run one job from the command line and save or show its result.

    python -m readmit JOB RAW_DIR [--out PATH] [--format parquet|csv|json] [--show N]

JOB is any job function of ``readmit.plans`` (for example ``build_feature_table``
or ``validate_feature_table``); RAW_DIR holds the four raw tables as Parquet.
With ``--out`` the result is written there; otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from readmit.session import build_session

MODULES = ("clean", "features", "checks", "audit", "analytics", "exports", "incremental",
           "model", "pipeline", "timeline", "release", "experiments")


def find_job(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"readmit.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and fn.__module__ == mod.__name__:
            return fn
    raise SystemExit(f"no job named {name!r} in readmit.plans")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m readmit", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("raw_dir")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(f"readmit-{args.job}")
    result = job(spark, args.raw_dir)
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
