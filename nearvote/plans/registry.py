"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from nearvote.plans import (
    evaluation,
    investments,
    peers,
    preparation,
    runs,
    scoring,
    specimens,
    steps,
    streams,
    updates,
    vectors,
)

JOB_MODULES = (
    investments,
    preparation,
    scoring,
    evaluation,
    runs,
    updates,
    streams,
    specimens,
    vectors,
    peers,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
