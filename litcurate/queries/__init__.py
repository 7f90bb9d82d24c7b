"""Predefined queries over a directory of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame, where `data_dir` contains the tables
defined in `sources.tables` as `TABLE.parquet`. Queries that run a job write to a new output folder
under `spark.checkpoint.dir`.

Each `NAME_sql` module is a DuckDB SQL reference implementation of the module `NAME`, written for
clarity rather than scale. The tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache


@cache
def all_queries() -> dict[str, Callable]:
    """Return every query in this package, keyed by function name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(__path__)
        if not info.name.endswith("_sql")
    ]
    modules = [importlib.import_module(f"{__name__}.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
