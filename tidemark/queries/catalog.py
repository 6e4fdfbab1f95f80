"""Registry of all predefined queries, keyed by function name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidemark.queries import (
    audits,
    history,
    marts,
    reports,
    snapshots,
    streams,
    upkeep,
    vault,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (snapshots, marts, history, vault, upkeep, audits, reports, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
