"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from specworth.plans import (
    components,
    estimates,
    exports,
    feed,
    learning,
    quality,
    reporting,
    revenue,
    sales,
    sketches,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    sales,
    revenue,
    components,
    estimates,
    exports,
    reporting,
    feed,
    quality,
    streams,
    sketches,
    learning,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query's full result, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
