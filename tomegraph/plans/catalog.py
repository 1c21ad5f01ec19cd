"""Registry of the predefined queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tomegraph.plans import (
    bestiary,
    creatures,
    links,
    pages,
    sites,
    spell_documents,
    spell_graph,
    spell_index,
    spell_pages,
    streams,
)

_QUERY_MODULES = (
    spell_pages,
    spell_documents,
    pages,
    bestiary,
    sites,
    links,
    spell_index,
    creatures,
    spell_graph,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
