"""Registry of all named queries."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyard.plans import (
    applications,
    estimates,
    executor_costs,
    incidents,
    levels,
    listing,
    models,
    resources,
    search,
    streams,
    tasks,
    trips,
    usage,
)

_TOPIC_MODULES = (
    levels,
    search,
    listing,
    usage,
    applications,
    incidents,
    tasks,
    resources,
    executor_costs,
    trips,
    estimates,
    streams,
    models,
)


class NamedQuery(NamedTuple):
    """A query's topic, function, docstring summary line and optional reference SQL."""

    topic: str
    run: Callable[..., DataFrame]
    summary: str
    sql: str | None


def get_named_queries() -> dict[str, NamedQuery]:
    """Return the public query functions of the topic modules, keyed by name."""
    return {
        name: NamedQuery(
            topic=module.__name__.rpartition(".")[2],
            run=member,
            summary=inspect.getdoc(member).splitlines()[0],
            sql=getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
