"""Registry of the built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from runlens.plans import (
    estimates,
    events,
    incremental,
    ingest,
    measures,
    operations,
    star,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        ingest,
        events,
        star,
        measures,
        operations,
        incremental,
        streams,
        estimates,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "data_dir" in inspect.signature(job).parameters
}
