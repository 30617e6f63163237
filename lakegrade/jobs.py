"""Registry of the jobs that can run on a folder of tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lakegrade.plans import (
    assistant,
    catalogs,
    customers,
    drills,
    gold,
    ingestion,
    medallion,
    profiles,
    quality,
    reporting,
)
from lakegrade.streaming import replays

Job = Callable[..., DataFrame]

_MODULES = (
    medallion,
    ingestion,
    quality,
    gold,
    reporting,
    catalogs,
    profiles,
    customers,
    drills,
    assistant,
    replays,
)


def _is_job(name: str, member: object, module_name: str) -> bool:
    if (
        name.startswith("_")
        or not inspect.isfunction(member)
        or member.__module__ != module_name
    ):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]


# A job is a public function defined in one of `_MODULES` whose only required parameters are `spark` and `data_dir`.
JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(name, member, module.__name__)
}
