"""Discover the built-in jobs and run one by name from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from changeloom.plans import (
    audits,
    batch_sync,
    decoding,
    delivery,
    prediction,
    sessions,
    stream_sync,
    streams,
    target,
)
from changeloom.runs import job_run
from changeloom.session import build_session

_MODULES = (
    stream_sync,
    batch_sync,
    decoding,
    sessions,
    delivery,
    target,
    streams,
    audits,
    prediction,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and _parameters(job)[:2] == ["spark", "data_dir"]
    }


def _parameters(job: Callable) -> list[str]:
    return list(inspect.signature(job).parameters)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run a job and write the returned DataFrame to the ``result`` table in its output directory."""
    jobs = all_jobs()
    parser = argparse.ArgumentParser(
        prog="changeloom.plans",
        description=main.__doc__,
        epilog="\n".join(
            f"{name}: {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(arguments)

    job = jobs[args.job]
    options = {"output": args.output} if "output" in _parameters(job) else {}
    with job_run(spark or build_session(args.job), args.job, args.output) as run:
        run.store("result", job(run.spark, args.data_dir, **options))
