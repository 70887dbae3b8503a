"""Choosing rows by order: latest row per key, top rows per key, global row numbers, samples.

``pick_max`` is the workhorse for "the winning row per key".  It is a plain aggregation of a
struct, so Spark combines rows on the map side before the shuffle: a key that holds a third of
all rows still sends one row per input partition across the network, where a ranking window
would send every row of the key to one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.operators.stats import materialize



def pick_max(df: DataFrame, keys: Sequence[str], rank: Sequence[Column],
             payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``rank`` tuple is greatest.

    ``rank`` columns compare left to right; NULL is smaller than any value, so a NULL rank
    value loses to a present one.  Remaining ties are broken by the payload values, which
    makes the choice deterministic.  Output columns are ``keys`` then ``payload``.
    """
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    payload = [c for c in payload if c not in keys]
    ranked = F.struct(*[r.alias(f"__r{i}") for i, r in enumerate(rank)],
                      *[F.col(f"`{c}`") for c in payload])
    best = df.groupBy(*keys).agg(F.max(ranked).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.`{c}`").alias(c) for c in payload])


def pick_min(df: DataFrame, keys: Sequence[str], rank: Sequence[Column],
             payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``rank`` tuple is smallest (NULL sorts first; use
    ``c.isNull()`` before ``c`` to put NULLs last).  Ties go to the smallest payload."""
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    payload = [c for c in payload if c not in keys]
    ranked = F.struct(*[r.alias(f"__r{i}") for i, r in enumerate(rank)],
                      *[F.col(f"`{c}`") for c in payload])
    best = df.groupBy(*keys).agg(F.min(ranked).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.`{c}`").alias(c) for c in payload])


def desc_nulls_first_key(c: Column) -> list[Column]:
    """Rank columns for 'descending with NULL first' under ``pick_max``."""
    return [c.isNull(), c]


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1,
                rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows per key under ``order`` (a ranking window Spark limits per group).

    Use when the order needs ascending text or when several rows per key are wanted; group
    sizes must be bounded, as each key's rows meet in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "__rn"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def _view(df: DataFrame, label: str) -> str:
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(name)
    return name


def _quoted(cols: Sequence[str]) -> str:
    return ", ".join(f"`{c}`" for c in cols)


def global_row_number(df: DataFrame, order: Sequence[str], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in a total ascending ``order`` (SQL expressions; negate a number for
    descending) without funnelling them into one task.

    Rows are range-partitioned on the order and checkpointed so partition membership is
    fixed; each partition numbers its rows locally and adds the count of all rows in earlier
    partitions, a table of one row per partition.  ``order`` must be total (end with a unique
    key) for the numbering to be repeatable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    src = _view(df, "rownum_in")
    keys = [f"__o{i}" for i in range(len(order))]
    exprs = ", ".join(f"{e} AS {k}" for e, k in zip(order, keys))
    ranged = spark.sql(f"""
        SELECT *, spark_partition_id() AS __pid FROM (
          SELECT /*+ REPARTITION_BY_RANGE({n}, {', '.join(keys)}) */ * FROM (
            SELECT *, {exprs} FROM {src}))""")
    ck = _view(materialize(ranged, "rownum-ranges"), "rownum_ck")
    return spark.sql(f"""
        WITH sizes AS (SELECT __pid, count(*) AS n FROM {ck} GROUP BY __pid),
        offsets AS (
          SELECT __pid, coalesce(sum(n) OVER (ORDER BY __pid ROWS BETWEEN UNBOUNDED PRECEDING
                                                          AND 1 PRECEDING), 0) AS off
          FROM sizes)
        SELECT /*+ BROADCAST(o) */ {', '.join(f'c.`{c}`' for c in cols)},
               CAST(o.off + row_number() OVER (PARTITION BY c.__pid ORDER BY {', '.join('c.' + k for k in keys)})
                    AS BIGINT) AS `{name}`
        FROM {ck} c JOIN offsets o ON c.__pid = o.__pid""")


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Attach, per row, the ``columns`` of the previous row of the same key under ``order``.

    Equivalent to ``lag`` over a window partitioned by ``keys``, but a key holding a large
    share of the rows is spread over many tasks: rows are numbered in one global order (range
    partitioned, which splits a hot key) and each row is joined to the row numbered one
    before it.  The join hashes on the unique row number, so it is balanced.  ``order`` must
    make the order within a key total.  The first row of a key gets NULLs.
    """
    keys = list(keys)
    spark = df.sparkSession
    numbered = global_row_number(df, [*[f"`{k}`" for k in keys], *order], "__seq")
    v = _view(numbered, "prev_in")
    cols = [c for c in numbered.columns if c != "__seq"]
    same = " AND ".join([f"p.__seq = c.__seq - 1"] + [f"p.`{k}` <=> c.`{k}`" for k in keys])
    prev = ", ".join(f"p.`{c}` AS `{prefix}{c}`" for c in columns)
    return spark.sql(f"""
        SELECT {', '.join(f'c.`{c}`' for c in cols)}, {prev}
        FROM {v} c LEFT JOIN {v} p ON {same}""")


def number_within_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      name: str = "seq") -> DataFrame:
    """1-based position of each row within its key under ``order``, like ``row_number`` over a
    window partitioned by ``keys`` but with a hot key spread over many tasks: rows get one
    global number and subtract the first number of their key (a map-side combined minimum)."""
    keys = list(keys)
    spark = df.sparkSession
    numbered = global_row_number(df, [*[f"`{k}`" for k in keys], *order], "__gn")
    v = _view(numbered, "within_in")
    cols = [c for c in numbered.columns if c != "__gn"]
    on = " AND ".join(f"s.`{k}` <=> c.`{k}`" for k in keys)
    return spark.sql(f"""
        WITH starts AS (SELECT {_quoted(keys)}, min(__gn) AS __start FROM {v} GROUP BY {_quoted(keys)})
        SELECT {', '.join(f'c.`{c}`' for c in cols)}, CAST(c.__gn - s.__start + 1 AS BIGINT) AS `{name}`
        FROM {v} c JOIN starts s ON {on}""")


def stable_sample(df: DataFrame, key: str, size: int = 100) -> DataFrame:
    """The first ``size`` distinct keys by lower-case hex md5 of the key, ties by key."""
    ids = df.select(key).where(F.col(key).isNotNull()).distinct()
    return ids.orderBy(F.md5(F.col(key)), F.col(key)).limit(size)


def top_up_sample(sample: DataFrame, df: DataFrame, key: str, size: int = 100) -> DataFrame:
    """Keep every member of ``sample`` and add ``max(0, size - members)`` non-members of ``df``
    in md5 order.  Members are never evicted, even when they left ``df``."""
    members = sample.select(key).distinct()
    room = max(0, size - members.count())
    if room == 0:
        return members
    candidates = df.select(key).where(F.col(key).isNotNull()).distinct().join(members, key, "left_anti")
    added = candidates.orderBy(F.md5(F.col(key)), F.col(key)).limit(room)
    return members.unionByName(added)
