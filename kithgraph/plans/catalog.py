"""Registry of all jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kithgraph.plans import (
    ages,
    changes,
    estimates,
    ingest,
    matching,
    models,
    mutual,
    reports,
    requests,
    streams,
    structure,
)

_JOB_MODULES = (
    reports,
    ingest,
    mutual,
    ages,
    requests,
    matching,
    structure,
    estimates,
    models,
    changes,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
