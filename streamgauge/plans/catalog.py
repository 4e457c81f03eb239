"""Catalog of the available plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamgauge.plans import (
    archive,
    lateness,
    messages,
    migration,
    recovery,
    streams,
    text,
)

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return all public functions in the plan modules with the signature `(spark, sf_dir)`, keyed by name."""
    return {
        name: function
        for module in (text, messages, lateness, streams, recovery, migration, archive)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
