"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from genofeat.plans import (
    cohort_checks,
    encoding,
    extraction,
    model_inputs,
    populations,
    results,
    scoring,
    streams,
    training,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    extraction,
    encoding,
    model_inputs,
    training,
    scoring,
    results,
    cohort_checks,
    populations,
    streams,
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
