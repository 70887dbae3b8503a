"""The tables that jobs maintain, kept in a database of the session's catalogue.

A table is replaced as a whole: its next state is written to a new folder, checked, and only then
does the table point there.  Readers of the old state are not disturbed, and a failed write or check
changes nothing.  With a shared metastore the tables outlive the application.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from estatelake.session import run_dir
from estatelake.sources.catalog import Catalog
from estatelake.sources.tables import SPECS, TableSpec


class ConstraintViolation(ValueError):
    """Raised when rows break a table's constraints; ``broken`` counts them by constraint."""

    def __init__(self, table: str, broken: dict[str, int]):
        super().__init__(f"{table}: " + ", ".join(f"{n} rows break {name}" for name, n in broken.items()))
        self.broken = broken


def _literal(value) -> str:
    return str(value).upper() if isinstance(value, bool) else repr(value)


class Store:
    """The maintained tables of one database, which is created when it is missing."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def ensure(self, spec: TableSpec) -> None:
        """Create an empty table with the declared columns and defaults; keep an existing one."""
        columns = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}"
            + (f" DEFAULT {_literal(spec.defaults[f.name])}" if f.name in spec.defaults else "")
            for f in spec.schema)
        if not self.spark.catalog.tableExists(self.name(spec.name)):
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(spec.name)} ({columns}) USING parquet "
                           f"LOCATION '{run_dir(self.spark, spec.name)}'")

    def required(self, table: str) -> tuple[str, ...]:
        """The columns that no row of a table may lack."""
        return SPECS[table].not_null

    def read(self, table: str) -> DataFrame:
        """The table as it stands, empty when it was never written; a later ``replace`` does not show in it."""
        self.ensure(SPECS[table])
        return self.spark.table(self.name(table))

    def append(self, table: str, rows: DataFrame) -> None:
        """Add rows; columns that they lack get the table's defaults."""
        self.ensure(SPECS[table])
        view = f"{self.database}_{table}_added"
        rows.createOrReplaceTempView(view)
        columns = ", ".join(f"`{c}`" for c in rows.columns)
        self.spark.sql(f"INSERT INTO {self.name(table)} ({columns}) SELECT {columns} FROM {view}")

    def log_checks(self, results: Iterable[tuple[str, str, str, int]]) -> None:
        """Add the results of one run of checks (name, table, status, failing rows) to the check log."""
        run, now = uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc)
        rows = [(run, f"{table}.{name}", table, status, failures, now) for name, table, status, failures in results]
        self.append("check_results", self.spark.createDataFrame(
            rows, "invocation_id string, check_id string, table_name string, status string, failures bigint, "
                  "created_at timestamp"))

    def replace(self, table: str, rows: DataFrame, checks: Mapping[str, str] | None = None) -> DataFrame:
        """Make ``rows`` the table's next state and return it as written.

        No row may lack a required column or fail one of ``checks`` (a SQL condition by name; NULL
        passes).  Failing rows are counted while the state is written, and repeated keys (those
        without a NULL) are counted on the written one; any of them stops the job with
        ``ConstraintViolation`` before the table changes.
        """
        spec = SPECS[table]
        self.ensure(spec)
        conditions = {f"not_null_{c}": f"`{c}` IS NOT NULL" for c in spec.not_null} | dict(checks or {})
        path, seen = run_dir(self.spark, table), Observation()
        counts = [F.count_if(~F.coalesce(F.expr(sql), F.lit(True))).alias(name) for name, sql in conditions.items()]
        (rows.select(*(F.col(f.name).cast(f.dataType) for f in spec.schema))
         .observe(seen, F.count("*").alias("rows"), *counts).write.parquet(path))
        broken = {name: n for name, n in seen.get.items() if n and name != "rows"}
        written = self.spark.read.schema(spec.schema).parquet(path)
        if spec.key and not broken:
            repeated = written.dropna(subset=list(spec.key)).groupBy(*spec.key).count().where("count > 1").count()
            broken = {"unique_" + "_".join(spec.key): repeated} if repeated else {}
        if broken:
            raise ConstraintViolation(table, broken)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.name(table))
        return written


def store_of(spark: SparkSession, base: str, name: str = "estate") -> Store:
    """The maintained tables that belong to a folder of raw tables; ``name`` tells several sets apart."""
    return Store(spark, f"{name}_{Catalog(spark, base).tag}")
