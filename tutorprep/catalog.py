"""Query registry that maps names to the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tutorprep.incremental import queries as incremental
from tutorprep.models import queries as models
from tutorprep.plans import queries as plans
from tutorprep.reports import queries as reports
from tutorprep.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    return {
        name: function
        for module in (plans, reports, incremental, streaming, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
