"""Entry points that run each job and report on a dataset directory: `query(spark, data_dir)`.

The dataset's tables are described in `casemart.sources.dataset`. Queries never modify them:
any output is written to a new workspace directory, then read back and returned.

Most queries have a `.sql` file of the same name containing the equivalent DuckDB query, which
serves as the test oracle. In those files, `$name` expands to `name.sql` as a subquery.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from datetime import datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Fixed timestamps keep query output deterministic across runs.
INGESTED_AT = datetime.fromisoformat("2026-06-01T03:00:00.250000+00:00")
TRANSFORMED_AT = datetime.fromisoformat("2026-06-01T03:05:00.500000+00:00")

# Whitespace character class in DuckDB regex syntax.
_WHITESPACE_PATTERN = r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name: the public subpackage functions that return a DataFrame."""
    modules = (
        import_module(info.name)
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def equivalent_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for the named query, or None if it has no SQL file."""
    path = next(Path(__file__).parent.rglob(f"{name}.sql"), None)
    if path is None:
        return None
    statement = path.read_text(encoding="utf-8").replace(
        "${whitespace}", _WHITESPACE_PATTERN
    )
    return re.sub(
        r"\$([a-z_]+)", lambda match: "(\n" + equivalent_sql(match[1]) + ")", statement
    )
