"""Run one job from the command line.

    python -m geotrends JOB BASE [OUT] [--set NAME=VALUE ...]

``BASE`` is the folder holding the raw feeds (``<table>.parquet`` each).
With ``OUT`` the result is written there as Parquet, replacing what was
there; without it a sample is printed.  ``--set`` gives the job's own
arguments, such as ``measure=deaths date=2021-03-07 viewport=Europe``.
``python -m geotrends --help`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from geotrends.plans import audit, changes, dashboard, derived, history, ingest, land, local_area, quality, summary, time_view, upsert, wide_series
from geotrends.streaming import reports, series

JOB_MODULES = [audit, changes, dashboard, derived, history, ingest, land, local_area, quality, summary, time_view, upsert, wide_series, reports, series]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``*_job(spark, base)`` function of the library, by job name."""
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            if name.endswith("_job") and callable(getattr(module, name)):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def job_arguments(job: Callable[..., DataFrame], settings: list[str]) -> dict[str, str | int]:
    """``NAME=VALUE`` texts as keyword arguments of ``job``; whole numbers where its default is one.

    Arguments that are tables can't be given as text.
    """
    accepted = {name: p for name, p in list(inspect.signature(job).parameters.items())[2:] if "DataFrame" not in str(p.annotation)}
    found = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in accepted:
            raise ValueError(f"no argument {name!r}; this job takes: {', '.join(accepted) or 'none'}")
        found[name] = int(value) if isinstance(accepted[name].default, int) else value
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m geotrends", description="Run one geotrends job.")
    parser.add_argument("job", choices=sorted(available), metavar="JOB", help="one of: " + ", ".join(sorted(available)))
    parser.add_argument("base", help="folder holding the raw feeds")
    parser.add_argument("out", nargs="?", help="folder to write the result to, as Parquet")
    parser.add_argument("--set", nargs="+", default=[], metavar="NAME=VALUE", help="arguments of the job itself")
    args = parser.parse_args(argv)
    try:
        settings = job_arguments(available[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))
    spark = SparkSession.builder.appName(f"geotrends-{args.job}").getOrCreate()
    result = available[args.job](spark, args.base, **settings)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
