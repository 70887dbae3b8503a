"""The hourly ingestion cycle replayed over stored responses.

Each hour upserts its search hits, expires listings unseen for seven days, takes the detail fetches
that are due, marks the details of expired listings stale and takes the price histories that are due.
What is due depends on earlier hours, but only on those of the same listing.  So the replay does not
go hour by hour over all tables: it follows every listing through its own hours, all in parallel.

Responses are first summed up by listing and hour, so even a listing with a third of all rows comes
with three small rows for each hour.  The hours themselves, 24 a day, are known to every task.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from estatelake.operators.stats import materialize
from estatelake.plans.details import DETAIL_COLUMNS, FLAT_COLUMNS, detail_upsert_sql
from estatelake.plans.history import history_upsert_sql
from estatelake.plans.search import KEYED_HITS, SEARCH_ROW_FULL
from estatelake.sources.catalog import Catalog
from estatelake.sources.store import Store

HOUR = 3600 * 1_000_000                # microseconds, as all times in the replay
WEEK = 7 * 24 * HOUR                   # unseen listings expire and histories grow stale after it
SEARCH, DETAILS, HISTORY = range(3)    # steps of a cycle, in order

# What a cycle changes for one listing.  Columns with a level hold its change against the hour before.
CHANGES = ("global_id string, hour timestamp, details_due int, histories_due int, inactive int, stale int, "
           "details bigint, errors bigint, events bigint, fetched boolean, priced boolean")
_ARROW = pa.schema([("global_id", pa.string()), ("hour", pa.timestamp("us", "UTC")),
                    *((c, pa.int32()) for c in ("details_due", "histories_due", "inactive", "stale")),
                    *((c, pa.int64()) for c in ("details", "errors", "events")),
                    ("fetched", pa.bool_()), ("priced", pa.bool_())])

# The last hit of each listing in each hour, and how many there were.
HOURLY_HITS_SQL = f"""
SELECT global_id, date_trunc('hour', fetched_at) AS hour, count(*) AS n, max(fetched_at) AS last_at,
       max_by(named_struct({{row}}), struct(fetched_at, response_id, pos)) AS hit,
       max(struct(fetched_at, response_id, pos)) AS place
FROM {KEYED_HITS} WHERE fetched_at IS NOT NULL GROUP BY global_id, date_trunc('hour', fetched_at)
"""

# Responses by listing, hour and step: how many, how many usable ones, the statuses they bring (those
# without a status are rows of their own in the detail table) and the time of the last one.
STEPS_SQL = f"""
SELECT global_id, unix_micros(hour) AS at, {SEARCH} AS step, n, n AS usable, CAST(NULL AS array<string>) AS statuses,
       0L AS unnamed, unix_micros(last_at) AS last_at
FROM {{hourly_hits}}
UNION ALL
SELECT requested_id, unix_micros(date_trunc('hour', fetched_at)), {DETAILS}, count(*), count_if(usable),
       collect_set(CASE WHEN usable THEN status END), count_if(usable AND status IS NULL), unix_micros(max(fetched_at))
FROM (SELECT *, error IS NULL AND requested_id <=> global_id AS usable FROM {{detail_fetches}}
      WHERE requested_id <> '' AND fetched_at IS NOT NULL)
GROUP BY requested_id, date_trunc('hour', fetched_at)
UNION ALL
SELECT global_id, unix_micros(date_trunc('hour', fetched_at)), {HISTORY}, count(*), count(*), NULL, 0L,
       unix_micros(max(fetched_at))
FROM {{price_events}} WHERE global_id IS NOT NULL AND fetched_at IS NOT NULL
GROUP BY global_id, date_trunc('hour', fetched_at)
"""

HOURS_SQL = """
SELECT unix_micros(hour) AS at, bool_or(searched) AS searched FROM (
  SELECT date_trunc('hour', fetched_at) AS hour, FALSE AS searched FROM {search_pages}
  UNION ALL SELECT date_trunc('hour', fetched_at), FALSE FROM {listing_records}
  UNION ALL SELECT date_trunc('hour', fetched_at), FALSE FROM {price_events}
  UNION ALL SELECT hour, TRUE FROM {hourly_hits})
WHERE hour IS NOT NULL GROUP BY hour ORDER BY at
"""


def follow_listing(steps: Iterable[dict], hours: list[int], searched: list[int]) -> Iterator[tuple]:
    """What each hour changes for one listing, as the columns of ``CHANGES`` after the first.

    ``steps`` are its rows of ``STEPS_SQL``, ``hours`` the starts of all cycles and ``searched`` of
    those with hits of any listing.  Only hours in which something may change are looked at: those
    with responses of the listing, the hour after, and the ones in which it expires or its history
    grows stale.
    """
    own: dict[int, dict[int, dict]] = {}
    for row in steps:
        own.setdefault(row["at"], {})[row["step"]] = row

    def first_after(starts: list[int], time: int) -> float:
        """The first of ``starts`` whose hour ends more than a week after ``time``."""
        place = bisect_right(starts, time + WEEK - HOUR)
        return starts[place] if place < len(starts) else float("inf")

    expires = priced_at = None
    stale: dict[str, bool] = {}            # rows of the detail table by status
    unnamed = unnamed_stale = 0            # and those without a status
    level, done, ahead = (0, 0, 0, 0), None, list(own)
    heapq.heapify(ahead)
    while ahead:
        at = heapq.heappop(ahead)
        if at == done or at == float("inf"):
            continue
        done, here = at, own.get(at, {})
        if SEARCH in here:
            expires = first_after(searched, here[SEARCH]["last_at"])
            heapq.heappush(ahead, expires)
        active = expires is not None and at < expires
        if expires is not None and not active:
            stale, unnamed_stale = dict.fromkeys(stale, True), unnamed
        details_due = active and (any(stale.values()) or unnamed_stale > 0 or not (stale or unnamed))
        fetches = here.get(DETAILS) if details_due else None
        if fetches:
            stale.update(dict.fromkeys(fetches["statuses"], False))
            unnamed += fetches["unnamed"]
        history_due = active and bool(stale or unnamed) and (priced_at is None or priced_at < at + HOUR - WEEK)
        events = here.get(HISTORY) if history_due else None
        if events:
            priced_at = events["last_at"]
            heapq.heappush(ahead, first_after(hours, priced_at))
        if here:
            following = bisect_right(hours, at)
            heapq.heappush(ahead, hours[following] if following < len(hours) else float("inf"))
        now = (int(details_due), int(history_due), int(expires is not None and not active),
               sum(stale.values()) + unnamed_stale)
        if now != level or fetches or events:
            usable = fetches["usable"] if fetches else 0
            yield (at, *(a - b for a, b in zip(now, level)), usable, fetches["n"] - usable if fetches else 0,
                   events["n"] if events else 0, fetches is not None, events is not None)
        level = now


def follow_listings(steps: DataFrame, hours: list[int], searched: list[int]) -> DataFrame:
    """The changes of all listings (``CHANGES``) from their rows of ``STEPS_SQL``."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        found: list[tuple] = []
        for global_id, own in groupby(rows, itemgetter("global_id")):
            found.extend((global_id, *change) for change in follow_listing(own, hours, searched))
            if len(found) >= 10_000:
                yield _batch(found)
                found = []
        yield _batch(found)

    return steps.repartition("global_id").sortWithinPartitions("global_id").mapInArrow(follow, CHANGES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


REPORT_SQL = """
WITH hits AS (SELECT hour, sum(n) AS hits FROM {hourly_hits} GROUP BY hour),
changes AS (
  SELECT hour, sum(details_due) AS details_due, sum(histories_due) AS histories_due, sum(inactive) AS inactive,
         sum(stale) AS stale, sum(details) AS details, sum(errors) AS errors, sum(events) AS events
  FROM {cycle_changes} GROUP BY hour)
SELECT h.hour AS cycle, coalesce(hits, 0) AS hits, coalesce(sum(inactive) OVER so_far, 0) AS inactive,
       coalesce(sum(details_due) OVER so_far, 0) AS details_due, coalesce(details, 0) AS details,
       coalesce(errors, 0) AS errors, coalesce(sum(stale) OVER so_far, 0) AS stale,
       coalesce(sum(histories_due) OVER so_far, 0) AS histories_due, coalesce(events, 0) AS events
FROM {cycle_hours} h LEFT JOIN hits ON h.hour = hits.hour LEFT JOIN changes c ON h.hour = c.hour
WINDOW so_far AS (ORDER BY h.hour)     -- one row for each hour
"""

# Each listing at the end: whether it has expired, and in which hour it last did.
ENDS_SQL = """
(SELECT global_id, sum(inactive) > 0 AS expired, max(CASE WHEN inactive > 0 THEN hour END) AS expired_in
 FROM {cycle_changes} GROUP BY global_id)
"""


def write_tables(cat: Catalog, store: Store) -> None:
    """Write the search, detail and history tables as the last cycle leaves them."""
    store.replace("search_results", cat.sql(f"""
        SELECT s.hit.*, NOT coalesce(e.expired, FALSE) AS is_active
        FROM (SELECT global_id, max_by(hit, place) AS hit FROM {{hourly_hits}} GROUP BY global_id) s
        LEFT JOIN {ENDS_SQL} e ON s.global_id = e.global_id"""))
    taken = """(SELECT f.* FROM {detail_fetches} f LEFT SEMI JOIN {cycle_changes} c
                ON c.fetched AND f.requested_id = c.global_id AND date_trunc('hour', f.fetched_at) = c.hour
                WHERE f.requested_id = f.global_id)"""
    store.replace("listing_details", cat.sql(f"""
        SELECT {DETAIL_COLUMNS}, is_stale FROM (
          SELECT d.*, coalesce(e.expired_in > d.last_fetched_at, FALSE) AS is_stale
          FROM ({detail_upsert_sql(taken, FLAT_COLUMNS)}) d LEFT JOIN {ENDS_SQL} e ON d.global_id = e.global_id)"""))
    store.replace("price_history", cat.sql(history_upsert_sql(
        """(SELECT p.* FROM {price_events} p LEFT SEMI JOIN {cycle_changes} c
            ON c.priced AND p.global_id = c.global_id AND date_trunc('hour', p.fetched_at) = c.hour)""")))


def ingest_cycle_replay(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """One row per hour with responses: hits taken, listings inactive, details due, fetched and failed,
    stale detail rows, histories due and price events taken.

    Starts from empty tables and writes the final search, detail and history tables to ``store``, by
    default a database of the folder.  Responses for listings that are not due are left out.
    """
    cat = Catalog(spark, base)
    cat.register("hourly_hits", materialize(cat.sql(HOURLY_HITS_SQL, row=SEARCH_ROW_FULL), "hourly-hits"))
    hours = cat.sql(HOURS_SQL).collect()
    changes = follow_listings(cat.sql(STEPS_SQL), [h["at"] for h in hours], [h["at"] for h in hours if h["searched"]])
    cat.register("cycle_changes", materialize(changes, "cycle-changes"))
    cat.register("cycle_hours", spark.createDataFrame([(h["at"],) for h in hours], "at long")
                 .selectExpr("timestamp_micros(at) AS hour"))
    write_tables(cat, store or Store(spark, f"estate_{cat.tag}"))
    return cat.sql(REPORT_SQL)
