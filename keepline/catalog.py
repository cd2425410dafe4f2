"""Registry of predefined queries by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keepline.billing import queries as billing
from keepline.cdc import queries as cdc
from keepline.events import queries as events
from keepline.learning import queries as learning
from keepline.loading import queries as loading
from keepline.plans import queries as plans
from keepline.reports import queries as reports
from keepline.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, reports, billing, learning, cdc, loading, events, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
