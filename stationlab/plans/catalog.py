"""Registry of jobs by name, used by the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stationlab.plans import (
    classifiers,
    climate,
    clustering,
    forecasts,
    ingest,
    network,
    reports,
    streams,
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        reports,
        climate,
        network,
        ingest,
        forecasts,
        classifiers,
        clustering,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
