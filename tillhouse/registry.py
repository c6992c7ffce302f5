"""Registry of named queries: every public function in the `queries` modules and `model.steps`."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import queries as learning
from tillhouse.mining import queries as mining
from tillhouse.model import queries as model
from tillhouse.model import steps
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, model, steps, quality, reports, mining, learning, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
