"""Registry of all queries that can run against a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeloom.apartments import queries as apartments
from lakeloom.coverage import queries as coverage
from lakeloom.music import queries as music
from lakeloom.rentals import queries as rentals
from lakeloom.shop import queries as shop
from lakeloom.taxi import queries as taxi
from lakeloom.web import queries as web

Query = Callable[[SparkSession, str], DataFrame]

# The public functions of each domain's ``queries`` module.
QUERIES: dict[str, Query] = {
    name: function
    for module in (music, apartments, rentals, shop, taxi, coverage, web)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
