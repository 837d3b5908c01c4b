"""Ready-made queries on a school's tables (see ``school``), grouped by topic.

Each is a function of a session and the folder that holds the tables, and returns a DataFrame. What a
query stores goes to a new scratch folder. Where SQL can state a result, ``<query>.sql`` lies beside
the code: a plain statement for DuckDB that the tests compare the query with.
"""

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "reports",
    "feeds",
    "snapshots",
    "specs",
    "tables",
    "history",
    "checks",
    "activity",
    "estimates",
    "streams",
    "lineage",
    "models",
    "commands",
)


def all_queries() -> dict[str, Query]:
    """Every query by its name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """The DuckDB statement that gives the same rows as a query, if there is one."""
    file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None
