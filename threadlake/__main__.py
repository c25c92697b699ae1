"""Command-line interface: ``python -m threadlake JOB FOLDER [name=value ...]``, or ``--list``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import SparkSession

from threadlake.plans import (
    answer_reports,
    comment_reports,
    crawl,
    discovery,
    exchange,
    extraction,
    harvest,
    learning,
    maintenance,
    streams,
    studies,
)

_JOB_MODULES = (
    harvest,
    studies,
    maintenance,
    exchange,
    extraction,
    crawl,
    answer_reports,
    comment_reports,
    discovery,
    streams,
    learning,
)


def discover_jobs(areas: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Callable]:
    """Return the modules' public functions that take ``(spark, folder, ...)``, keyed by name."""
    return {
        name: job
        for module in areas
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(job).parameters)[:2] == ["spark", "folder"]
    }


def parse_options(job: Callable, pairs: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` pairs into job kwargs, decoding non-string parameters as JSON."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    options = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name not in parameters:
            raise ValueError(f"{job.__name__} takes {list(parameters)}, not {name!r}")
        default = parameters[name].default
        is_string = (
            isinstance(default, str) or parameters[name].annotation == str | None
        )
        options[name] = value if is_string else json.loads(value)
    return options


def main(
    arguments: Sequence[str] | None = None, areas: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run one job, then show the first rows of its result or save all of them."""
    jobs = discover_jobs(areas)
    parser = argparse.ArgumentParser(prog="threadlake", description=main.__doc__)
    parser.add_argument("job", nargs="?", help="the job to run; see --list")
    parser.add_argument(
        "folder", nargs="?", help="the folder that holds the input tables"
    )
    parser.add_argument(
        "options", nargs="*", metavar="name=value", help="the job's own options"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result there as Parquet"
    )
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_intermixed_args(arguments)
    if args.list:
        for name, job in jobs.items():
            print(f"{name:36} {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs or not args.folder:
        parser.error(
            "name a job from --list and the folder that holds its input tables"
        )
    try:
        options = parse_options(jobs[args.job], args.options)
    except ValueError as error:
        parser.error(str(error))

    spark = SparkSession.builder.appName(f"threadlake {args.job}").getOrCreate()
    result_df = jobs[args.job](spark, args.folder, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
