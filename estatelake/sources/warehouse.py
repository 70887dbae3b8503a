"""Versioned Parquet tables on a shared file system.

Spark cannot overwrite a path it is reading, so every write of a table goes to a new numbered
snapshot folder ``<root>/<table>/v<number>``; readers take the highest snapshot that carries
Spark's ``_SUCCESS`` marker.  A snapshot may also record the stream batch that produced it, so
a replayed micro-batch can be recognised and skipped.  It may hold only rows to add to those of the
snapshots before it, so that a small batch need not rewrite a large table.  One writer per table is
assumed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from estatelake.sources.tables import TableSpec

_SNAPSHOT = re.compile(r"^v(\d{6,})(?:-b(\d+))?(-added)?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


class Warehouse:
    """A folder of versioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def snapshots(self, name: str) -> list[tuple[int, int | None, str]]:
        """Committed snapshots of a table as (version, batch id, path), oldest first."""
        fs, hpath, jvm = _fs(self.spark, self.table_dir(name))
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            child = status.getPath()
            match = _SNAPSHOT.match(child.getName())
            if match and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                batch = int(match.group(2)) if match.group(2) is not None else None
                found.append((int(match.group(1)), batch, child.toString()))
        return sorted(found)

    def _last_version(self, name: str) -> int:
        """Greatest version number of any snapshot folder, committed or not, so a write that
        died half way is never reused as a target."""
        fs, hpath, _ = _fs(self.spark, self.table_dir(name))
        if not fs.exists(hpath):
            return 0
        versions = [int(m.group(1)) for m in (_SNAPSHOT.match(st.getPath().getName())
                                               for st in fs.listStatus(hpath)) if m]
        return max(versions, default=0)

    def exists(self, name: str) -> bool:
        return bool(self.snapshots(name))

    def last_batch(self, name: str) -> int | None:
        """Greatest stream batch id recorded on any snapshot of the table."""
        batches = [b for _, b, _ in self.snapshots(name) if b is not None]
        return max(batches) if batches else None

    def current(self, name: str) -> list[str]:
        """Paths of the latest whole snapshot and of those with rows added since."""
        paths = [path for _, _, path in self.snapshots(name)]
        whole = [i for i, path in enumerate(paths) if not path.endswith("-added")]
        return paths[whole[-1] if whole else 0:]

    def read(self, name: str, spec: TableSpec | None = None) -> DataFrame:
        """The table's present rows; an empty frame of ``spec`` when it has no snapshot yet."""
        snaps = self.current(name)
        if not snaps:
            if spec is None:
                raise FileNotFoundError(f"table {name} has no snapshot under {self.root}")
            return self.spark.createDataFrame([], spec.schema)
        reader = self.spark.read
        if spec is not None:
            reader = reader.schema(spec.schema)
        return reader.parquet(*snaps)

    def write(self, name: str, df: DataFrame, batch_id: int | None = None, added: bool = False) -> str:
        """Write ``df`` as the next snapshot of ``name``, or as rows ``added`` to it; return its path."""
        version = self._last_version(name) + 1
        suffix = (f"-b{batch_id}" if batch_id is not None else "") + ("-added" if added else "")
        path = f"{self.table_dir(name)}/v{version:06d}{suffix}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def ensure(self, spec: TableSpec) -> None:
        """Create an empty first snapshot when the table does not exist; keep existing data."""
        if not self.exists(spec.name):
            self.write(spec.name, self.spark.createDataFrame([], spec.schema))
