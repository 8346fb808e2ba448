"""Discover the library's queries: functions with the signature `name(spark, data_dir) -> DataFrame`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from reelmill import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    returns_dataframe = signature.return_annotation in (DataFrame, "DataFrame")
    return returns_dataframe and list(signature.parameters) == ["spark", "data_dir"]


def collect_queries(modules: Iterable[ModuleType]) -> dict[str, Query]:
    functions = dict(
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return {
        name: functions[name]
        for name in sorted(functions)
        if _is_query(functions[name])
    }


def find_queries() -> dict[str, Query]:
    """Return all film queries, keyed by name."""
    return collect_queries(
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
