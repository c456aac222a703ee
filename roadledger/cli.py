"""Run one job on a data directory."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from roadledger.catalog import JOB_PACKAGES, find_jobs
from roadledger.policy import DEFAULT_POLICY
from roadledger.session import build_session
from roadledger.sources.dataset import Dataset
from roadledger.sources.output import Changes


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> None:
    """Run the job named on the command line and show the first rows of its result."""
    jobs = find_jobs(packages, with_inputs=True)
    parser = argparse.ArgumentParser(prog="roadledger", description=__doc__)
    parser.add_argument(
        "job", nargs="?", choices=jobs, metavar="job", help="see --list"
    )
    parser.add_argument(
        "data_dir", nargs="?", help="the tables, or the output of an earlier job"
    )
    parser.add_argument(
        "out_dir", nargs="?", help="where to publish; optional for reports"
    )
    parser.add_argument("--list", action="store_true", help="name all jobs and stop")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job or a field of its policy, such as as_of=2024-01-01",
    )
    args = parser.parse_args(argv)
    if args.list:
        for name, job in jobs.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.data_dir is None:
        parser.error("name a job and a data folder")

    job = jobs[args.job]
    writes_output = "out_dir" in inspect.signature(job).parameters
    if writes_output and args.out_dir is None:
        parser.error(f"{args.job} writes tables and needs an output folder")
    try:
        options = parse_options(job, args.set)
    except (ValueError, ArithmeticError) as error:
        parser.error(f"--set: {error}")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("roadledger").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(
        spark, args.data_dir, *([args.out_dir] if writes_output else []), **options
    )
    if args.out_dir and not writes_output:
        output = Dataset(spark, args.data_dir).open_output(args.out_dir)
        output.commit(Changes(replace={args.job: result_df}), run=args.job)
        result_df = output.read(args.job)
    result_df.show(truncate=40)


def parse_options(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments for ``job``, cast to their defaults' types."""
    parameters = inspect.signature(job).parameters
    options, policy_overrides = {}, {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name in parameters and name not in (
            "spark",
            "data_dir",
            "out_dir",
            "policy",
        ):
            options[name] = _cast_to_default_type(parameters[name].default, raw_value)
        elif "policy" in parameters and name in vars(DEFAULT_POLICY):
            policy_overrides[name] = _cast_to_default_type(
                getattr(DEFAULT_POLICY, name), raw_value
            )
        else:
            raise ValueError(f"{job.__name__} has no parameter {name}")
    for name, param in parameters.items():
        if (
            param.kind is param.KEYWORD_ONLY
            and param.default is param.empty
            and name not in options
        ):
            raise ValueError(f"{job.__name__} needs the parameter {name}")
    return (
        {**options, "policy": replace(DEFAULT_POLICY, **policy_overrides)}
        if policy_overrides
        else options
    )


def _cast_to_default_type(default: object, raw_value: str) -> object:
    if isinstance(default, date):
        return date.fromisoformat(raw_value)
    if isinstance(default, (bool, tuple, Mapping)):
        return type(default)(json.loads(raw_value))
    return (
        raw_value
        if default in (None, inspect.Parameter.empty)
        else type(default)(raw_value)
    )
