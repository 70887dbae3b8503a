"""Exact order statistics per group that stay balanced when one group holds most rows.

``median`` keeps every distinct value of a group in one aggregation buffer, so a city holding
a third of all listings would build one huge buffer in one task.  Here values are first counted
per (group, value) - a map-side combined aggregation - and the counted values are summed in one
global order with range partitioning, which splits a large group over many tasks.  Only the
(at most two) middle values of each group are kept in the end.

Lineage is cut by writing small intermediate tables (the counted values, the range-partitioned
rows with their partition number) to the shared folder: each is computed by one job and read
back, so an expensive input is evaluated once, and a lost executor re-reads files instead of
recomputing the input.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from estatelake.session import run_dir


def _view(df: DataFrame, label: str) -> str:
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(name)
    return name


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared folder and read it back."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def count_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group and non-NULL value: ``__v`` and its count ``__w``, written once.

    The aggregation combines map-side, so a hot group costs one partial row per distinct value
    and partition; the result is at most the size of the input and usually far smaller.
    """
    src = _view(df, "count_in")
    k = "".join(f"`{c}`, " for c in keys)
    return materialize(df.sparkSession.sql(f"""
        SELECT {k}`{value}` AS __v, count(*) AS __w FROM {src}
        WHERE `{value}` IS NOT NULL GROUP BY {k}`{value}`"""), "counted-values")


def ordered_cumsum(df: DataFrame, order: Sequence[str], weight: str, name: str,
                   partitions: int | None = None) -> DataFrame:
    """Running sum of ``weight`` over the whole frame in ascending ``order`` (column names,
    which must make the order total).

    Rows are range-partitioned on ``order`` and written with their partition number so that
    partition membership is fixed; each partition sums locally and adds the total of all earlier partitions, a table
    with one row per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    src = _view(df, "cumsum_in")
    keys = ", ".join(f"`{c}`" for c in order)
    ranged = spark.sql(f"""
        SELECT *, spark_partition_id() AS __pid FROM (
          SELECT /*+ REPARTITION_BY_RANGE({n}, {keys}) */ * FROM {src})""")
    ck = _view(materialize(ranged, "cumsum-ranges"), "cumsum_ck")
    local_order = ", ".join(f"c.`{c}`" for c in order)
    return spark.sql(f"""
        WITH totals AS (SELECT __pid, sum(`{weight}`) AS t FROM {ck} GROUP BY __pid),
        offsets AS (
          SELECT __pid, coalesce(sum(t) OVER (ORDER BY __pid ROWS BETWEEN UNBOUNDED PRECEDING
                                                          AND 1 PRECEDING), 0) AS off
          FROM totals)
        SELECT /*+ BROADCAST(o) */ {', '.join(f'c.`{c}`' for c in cols)},
               CAST(o.off + sum(c.`{weight}`) OVER (PARTITION BY c.__pid ORDER BY {local_order}
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS `{name}`
        FROM {ck} c JOIN offsets o ON c.__pid = o.__pid""")


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values when the count is
    even); NULL values are ignored and groups without a value are absent."""
    return median_of_counts(count_values(df, keys, value), keys, name)


def median_of_counts(counted: DataFrame, keys: Sequence[str], name: str = "median") -> DataFrame:
    """Exact median per group from the counted values of ``count_values``."""
    keys = list(keys)
    spark = counted.sparkSession
    k = "".join(f"`{c}`, " for c in keys)
    cum = ordered_cumsum(counted, [*keys, "__v"], "__w", "__cum")
    cv = _view(cum, "median_cum")
    on = " AND ".join(f"c.`{c}` <=> s.`{c}`" for c in keys) or "TRUE"
    group = ", ".join(f"`{c}`" for c in keys)
    sizes_group = f"GROUP BY {group}" if keys else ""
    out_keys = "".join(f"c.`{c}`, " for c in keys)
    return spark.sql(f"""
        WITH sizes AS (
          SELECT {k}min(__cum - __w) AS start, sum(__w) AS n FROM {cv} {sizes_group}),
        picks AS (
          SELECT {out_keys}CAST(c.__v AS DOUBLE) AS v,
                 floor((s.n + 1) / 2) BETWEEN c.__cum - s.start - c.__w + 1 AND c.__cum - s.start AS lower,
                 floor(s.n / 2) + 1 BETWEEN c.__cum - s.start - c.__w + 1 AND c.__cum - s.start AS upper
          FROM {cv} c JOIN sizes s ON {on})
        SELECT {group + ', ' if keys else ''}(sum(CASE WHEN lower THEN v END) + sum(CASE WHEN upper THEN v END)) / 2
               AS `{name}`
        FROM picks WHERE lower OR upper {('GROUP BY ' + group) if keys else ''}""")


def running_max_before(df: DataFrame, order: Sequence[str], value: str, name: str,
                       partitions: int | None = None) -> DataFrame:
    """Greatest ``value`` over all rows strictly before each row in ascending ``order``
    (column names making the order total); NULL for the first row.

    Same plan as ``ordered_cumsum``: rows are range-partitioned on the order and written;
    each partition takes its local running maximum and combines it with the maximum of all
    earlier partitions, a table with one row per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    src = _view(df, "runmax_in")
    keys = ", ".join(f"`{c}`" for c in order)
    ranged = spark.sql(f"""
        SELECT *, spark_partition_id() AS __pid FROM (
          SELECT /*+ REPARTITION_BY_RANGE({n}, {keys}) */ * FROM {src})""")
    ck = _view(materialize(ranged, "runmax-ranges"), "runmax_ck")
    local_order = ", ".join(f"c.`{c}`" for c in order)
    return spark.sql(f"""
        WITH tops AS (SELECT __pid, max(`{value}`) AS t FROM {ck} GROUP BY __pid),
        carried AS (
          SELECT __pid, max(t) OVER (ORDER BY __pid ROWS BETWEEN UNBOUNDED PRECEDING
                                                       AND 1 PRECEDING) AS before
          FROM tops)
        SELECT /*+ BROADCAST(o) */ {', '.join(f'c.`{c}`' for c in cols)},
               CASE WHEN o.before IS NULL THEN c.local
                    WHEN c.local IS NULL THEN o.before
                    ELSE greatest(o.before, c.local) END AS `{name}`
        FROM (SELECT c.*, max(c.`{value}`) OVER (PARTITION BY c.__pid ORDER BY {local_order}
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS local
              FROM {ck} c) c
        JOIN carried o ON c.__pid = o.__pid""")
