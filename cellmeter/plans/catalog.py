"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cellmeter.plans import (
    activity,
    antenna_health,
    archive,
    billing,
    capacity,
    estimates,
    hourly,
    live,
    live_metrics,
    mobility,
    predictions,
    topic,
    users,
)

_MODULES = (
    hourly,
    billing,
    users,
    live,
    live_metrics,
    topic,
    archive,
    antenna_health,
    capacity,
    activity,
    mobility,
    estimates,
    predictions,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def get_sql_statement(name: str) -> str | None:
    """Return the DuckDB reference query for a plan's default output, or None if it is not exact."""
    return getattr(inspect.getmodule(PLANS[name]), f"{name.upper()}_SQL", None)
