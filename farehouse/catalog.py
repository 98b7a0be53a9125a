"""Every ready-made query by name. A query takes a session and a folder of source tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farehouse.learning import queries as learning
from farehouse.models import queries as models
from farehouse.models import steps
from farehouse.plans import queries as plans
from farehouse.plans import trial_builds
from farehouse.quality import queries as quality
from farehouse.reports import queries as reports
from farehouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        models,
        plans,
        trial_builds,
        quality,
        reports,
        learning,
        streaming,
        steps,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
