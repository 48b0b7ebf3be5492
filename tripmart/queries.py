"""Discover the built-in queries: functions that take a SparkSession and a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("etl", "plans", "quality", "incremental", "streaming", "models")


def discover_queries() -> dict[str, Query]:
    """Collect the public DataFrame-returning functions of each ``queries`` module, by name."""
    modules = [import_module(f"tripmart.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
