"""Job discovery based on a common function signature."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickerloom import plans

Job = Callable[..., DataFrame]
JOB_ARGUMENTS = ["spark", "data_dir", "out_dir"]


def all_jobs() -> dict[str, Job]:
    """Return all jobs in `tickerloom.plans`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith("_sql"):
            continue
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if (
                inspect.isfunction(member)
                and _leading_parameter_names(member) == JOB_ARGUMENTS
            ):
                jobs[name] = member
    return jobs


def _leading_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)[: len(JOB_ARGUMENTS)]
