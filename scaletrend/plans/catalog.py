"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from scaletrend.plans import (
    audits,
    competitions,
    feeds,
    goals,
    ingest,
    page,
    predictions,
    series,
    streams,
    trends,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        streams,
        feeds,
        audits,
        series,
        goals,
        trends,
        page,
        competitions,
        predictions,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
