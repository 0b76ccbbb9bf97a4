"""Registry of all built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lapsewise.plans import (
    campaigns,
    changes,
    cohorts,
    customers,
    dashboard,
    estimates,
    history,
    ingest,
    live,
    models,
    publish,
)

MODULES = (
    ingest,
    customers,
    cohorts,
    dashboard,
    publish,
    history,
    campaigns,
    changes,
    live,
    estimates,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
