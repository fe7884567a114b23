"""Registry of all queries by name. Each takes a SparkSession and a folder of the shop's tables."""

from __future__ import annotations

import inspect

from tillhouse.analytics import queries as analytics
from tillhouse.models import queries as models
from tillhouse.plans import queries as jobs
from tillhouse.predictions import queries as predictions
from tillhouse.quality import queries as quality
from tillhouse.streaming import queries as streams

QUERIES = {
    name: function
    for module in (jobs, models, quality, analytics, streams, predictions)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
