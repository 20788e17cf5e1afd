"""Plan discovery by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from churnmill.plans import (
    features,
    models,
    monitoring,
    quality,
    retail,
    store,
    streams,
    synthetic,
)

# A plan takes a SparkSession and a source directory, plus an `as_of` date if its result is date-dependent.
Plan = Callable[..., DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            features,
            store,
            quality,
            retail,
            monitoring,
            models,
            streams,
            synthetic,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def accepts_as_of(plan: Plan) -> bool:
    return "as_of" in inspect.signature(plan).parameters
