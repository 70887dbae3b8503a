"""Named views over one folder of raw tables, so jobs are written as Spark SQL.

Each raw source is registered once per folder as a temporary view that reads its Parquet file
under the declared schema.  Derived tables (the search, detail and history tables, the mart)
are registered on first use as views defined in SQL over those, so every job compiles to a
single Catalyst plan that prunes columns and pushes filters down to the scans.  View names
carry a short hash of the folder, so several folders can be open in one session.
"""

from __future__ import annotations

import hashlib
import re
import weakref
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from estatelake.sources.tables import RAW_SCHEMAS, raw_path

# Derived views: name -> function(catalog) returning the defining SELECT.  Filled by the
# modules that own the tables.
DERIVED: dict[str, Callable[["Catalog"], str]] = {}

_PLACEHOLDER = re.compile(r"\{([a-z_][a-z0-9_]*)\}")


def derived(name: str):
    """Register the decorated function as the definition of the derived view ``name``."""
    def wrap(fn: Callable[["Catalog"], str]):
        DERIVED[name] = fn
        return fn
    return wrap


def _load_definitions(table: str) -> bool:
    """Import the modules that define the derived views; True when ``table`` is one of them."""
    import importlib
    for module in ("search", "details", "history", "mart"):
        importlib.import_module(f"estatelake.plans.{module}")
    return table in DERIVED


class Catalog:
    """Views of one folder of raw tables in one session."""

    _registered: "weakref.WeakKeyDictionary[SparkSession, dict[str, set[str]]]" = weakref.WeakKeyDictionary()

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.tag = hashlib.sha1(self.base.encode()).hexdigest()[:10]
        per_session = Catalog._registered.setdefault(spark, {})
        self._done = per_session.setdefault(self.base, set())

    def name(self, table: str) -> str:
        return f"{table}_{self.tag}"

    def view(self, table: str) -> str:
        """The view name of ``table``, registering it (and what it reads) on first use."""
        full = self.name(table)
        if full in self._done:
            return full
        if table in RAW_SCHEMAS:
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {full} ({RAW_SCHEMAS[table]}) "
                f"USING parquet OPTIONS (path '{raw_path(self.base, table)}')")
        elif table in DERIVED or _load_definitions(table):
            body = self.render(DERIVED[table](self))
            self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {full} AS {body}")
        else:
            raise KeyError(f"unknown table {table}")
        self._done.add(full)
        return full

    def render(self, text: str, **values) -> str:
        """Replace ``{table}`` placeholders by view names and ``{name}`` by given values."""
        def sub(m: re.Match) -> str:
            key = m.group(1)
            if key in values:
                return str(values[key])
            return self.view(key)
        return _PLACEHOLDER.sub(sub, text)

    def sql(self, text: str, **values) -> DataFrame:
        """Run a SELECT written with ``{table}`` placeholders."""
        return self.spark.sql(self.render(text, **values))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.view(table))

    def register(self, table: str, df: DataFrame) -> str:
        """Expose a computed frame as the view of ``table`` for later SQL."""
        full = self.name(table)
        df.createOrReplaceTempView(full)
        self._done.add(full)
        return full


def ts_literal(value) -> str:
    """A Spark SQL timestamp literal for a Python datetime (UTC)."""
    return f"TIMESTAMP '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'"
