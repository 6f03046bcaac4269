"""Registry of named queries and the reference DuckDB SQL that tests compare them against."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "streaming", "reports", "risk", "models")


def queries() -> dict[str, Query]:
    """Return the public functions of the `queries` modules, keyed by name.

    Each function takes a SparkSession and a dataset directory.
    """
    modules = [import_module(f"cardflow.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }


def find_sql_files() -> dict[str, Path]:
    """Return the files in the `sql` directories, keyed by query or step name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_sql(sql: str) -> str:
    """Replace each `{name}` placeholder with the contents of `name.sql` as a subquery."""
    return re.sub(
        r"\{([a-z]+(?:_[a-z]+)+)\}",
        lambda match: f"({get_expected_sql(match[1])})",
        sql,
    )


def get_expected_sql(name: str) -> str:
    """Return the query's reference DuckDB SQL, which reads views named after the dataset tables."""
    return expand_sql(find_sql_files()[name].read_text(encoding="utf-8"))
