"""Registry of all ready-to-run queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clickloom.plans import (
    ads,
    ingest,
    items,
    logins,
    marketing,
    orders,
    pages,
    predictions,
    risk,
    upkeep,
    users,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        items,
        pages,
        users,
        marketing,
        ads,
        logins,
        orders,
        risk,
        predictions,
        upkeep,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
