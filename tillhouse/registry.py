"""Registry of queries and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillhouse.streaming.changes import ChangeMerge
from tillhouse.streaming.feed import FeedDeduplication, SilverIngest
from tillhouse.streaming.gold import LiveSalesCells, LiveTopMerchants
from tillhouse.streaming.sessions import TradingSessions
from tillhouse.streaming.windows import HourlySales, MissingCategoryAlerts

Query = Callable[[SparkSession, str], DataFrame]

STREAMS = {
    "silver-ingest": SilverIngest,
    "dedupe-feed": FeedDeduplication,
    "sales-cells": LiveSalesCells,
    "top-merchants": LiveTopMerchants,
    "hourly-sales": HourlySales,
    "missing-category-alerts": MissingCategoryAlerts,
    "trading-sessions": TradingSessions,
    "change-merge": ChangeMerge,
}

_PACKAGES = (
    "plans",
    "jobs",
    "incremental",
    "quality",
    "merchants",
    "insights",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions of each ``queries`` module by name."""
    modules = [import_module(f"tillhouse.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
