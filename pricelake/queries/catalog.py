"""Registry of query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricelake.queries import (
    audits,
    closes,
    daily_loads,
    feeds,
    live,
    models,
    tick_loads,
    ticks,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        daily_loads,
        tick_loads,
        feeds,
        live,
        upkeep,
        audits,
        closes,
        ticks,
        models,
    )
    for name, member in inspect.getmembers(module, inspect.isfunction)
    if member.__module__ == module.__name__ and not name.startswith("_")
}
