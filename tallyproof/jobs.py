"""Job discovery. A job is a public function in ``plans`` or ``streaming`` taking a session and an input directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyproof import plans, streaming

_LEADING_PARAMETERS = (["spark", "data_dir"], ["spark", "landing_dir"])


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed and sorted by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if (
                    is_public
                    and list(inspect.signature(function).parameters)[:2]
                    in _LEADING_PARAMETERS
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))
