"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

JOB_PACKAGES = tuple(
    f"roadledger.{name}"
    for name in "journal models plans quality reports sources streaming workflows".split()
)


def find_jobs(
    packages: Iterable[str] = JOB_PACKAGES, with_inputs: bool = False
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``packages`` that require only ``spark`` and ``data_dir``.

    ``with_inputs`` also includes jobs with required keyword-only inputs, such as a second directory.
    """
    jobs = {}
    for package in packages:
        for module_info in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs |= {name: job for name, job in members if _is_job(job, with_inputs)}
    return dict(sorted(jobs.items()))


def _is_job(function: Callable, with_inputs: bool) -> bool:
    required_params = [
        param.name
        for param in inspect.signature(function).parameters.values()
        if param.default is param.empty
        and not (with_inputs and param.kind is param.KEYWORD_ONLY)
    ]
    return required_params == [
        "spark",
        "data_dir",
    ] and not function.__name__.startswith("_")
