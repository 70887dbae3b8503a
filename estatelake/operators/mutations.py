"""Table mutations expressed as ``(current state, change) -> next state``.

Parquet files are immutable, so a change returns the table's next state and the caller writes
it as a new snapshot.  All operators are set-based: one anti-join and one union per step, never
a row-by-row loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.operators.ranking import pick_max


class SchemaDrift(ValueError):
    """Raised when a change does not have the target's columns and types."""


def any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                     first: Column | None = None) -> DataFrame:
    """Add batch rows whose key is not in ``target``; existing rows keep their values.

    Within the batch the smallest ``first`` (for example the earliest time) is kept per key.
    """
    keys = list(keys)
    cols = target.columns
    batch = batch.select(*cols).where(~any_null(keys))
    if first is not None:
        payload = [c for c in cols if c not in keys]
        batch = pick_max(batch, keys, [-F.unix_micros(first)], payload)
    else:
        batch = batch.dropDuplicates(keys)
    new = batch.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*cols))


def schema_differences(expected, actual) -> list[tuple[str, str, str | None, str | None]]:
    """(column, kind, expected type, actual type) for missing, extra and retyped columns."""
    exp = {f.name: f.dataType.simpleString() for f in expected.fields}
    act = {f.name: f.dataType.simpleString() for f in actual.fields}
    out = []
    for name, t in exp.items():
        if name not in act:
            out.append((name, "missing", t, None))
        elif act[name] != t:
            out.append((name, "type", t, act[name]))
    for name, t in act.items():
        if name not in exp:
            out.append((name, "extra", None, t))
    return out


def incremental_merge(target: DataFrame | None, source: DataFrame, key: str = "global_id",
                      mark_col: str = "ingested_at", full_refresh: bool = False) -> DataFrame:
    """Replace by key the source rows loaded strictly after the target's high-water mark.

    A missing or empty target, or ``full_refresh``, loads the whole source.  A source whose
    columns or types differ from the target's fails with ``SchemaDrift``.
    """
    if target is None or full_refresh:
        return source
    drift = schema_differences(target.schema, source.schema)
    if drift:
        raise SchemaDrift(f"source differs from target: {drift}")
    mark = target.agg(F.max(mark_col)).first()[0]
    if mark is None:
        return source
    changed = source.where(F.col(mark_col) > F.lit(mark))
    kept = target.join(changed.select(key), key, "left_anti")
    return kept.unionByName(changed)
