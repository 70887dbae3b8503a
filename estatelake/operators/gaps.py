"""Gap-based sessions (runs of events closer than a gap) without hot-key tasks.

A session breaks where two consecutive events of a key are more than ``gap`` apart.  Events are
first aggregated into buckets of width ``gap``: two events in one bucket are at most ``gap``
apart, so a bucket never contains a break.  That aggregation combines map-side, so a key holding
a third of all events costs no single task more than the others.  Breaks are then found between
consecutive buckets of a key; a key has at most (time span / gap) buckets, a bound set by time,
not by data volume.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def gap_sessions(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int,
                 counters: dict[str, str] | None = None,
                 session_col: str = "session", start_col: str = "session_start",
                 end_col: str = "session_end") -> DataFrame:
    """One row per session: keys, 1-based session number, first and last time, summed counters.

    ``counters`` maps output names to numeric input columns that are summed per session (a
    column of ones counts events).  A gap exactly equal to ``gap_seconds`` does not break.
    """
    keys = list(keys)
    counters = counters or {}
    view = f"gap_input_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    width = int(gap_seconds) * 1_000_000
    k = ", ".join(f"`{c}`" for c in keys)
    sums = "".join(f", sum(`{src}`) AS `{name}`" for name, src in counters.items())
    resums = "".join(f", CAST(sum(`{name}`) AS BIGINT) AS `{name}`" for name in counters)
    return df.sparkSession.sql(f"""
        WITH buckets AS (
          SELECT {k}, floor(unix_micros(`{ts}`) / {width}) AS bucket,
                 min(`{ts}`) AS first_at, max(`{ts}`) AS last_at{sums}
          FROM {view} WHERE `{ts}` IS NOT NULL
          GROUP BY {k}, floor(unix_micros(`{ts}`) / {width})),
        marked AS (
          SELECT *, CASE WHEN unix_micros(first_at) - unix_micros(lag(last_at) OVER w) <= {width}
                         THEN 0 ELSE 1 END AS starts
          FROM buckets WINDOW w AS (PARTITION BY {k} ORDER BY bucket)),
        numbered AS (
          SELECT *, CAST(sum(starts) OVER (PARTITION BY {k} ORDER BY bucket
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INT)
                    AS `{session_col}`
          FROM marked)
        SELECT {k}, `{session_col}`, min(first_at) AS `{start_col}`, max(last_at) AS `{end_col}`{resums}
        FROM numbered GROUP BY {k}, `{session_col}`""")
