"""Builds of the derived tables: what a failed check holds back, publishing behind checks, and the
daily incremental build of the mart replayed over all fetches.

The replay does not build the mart once a day.  What a build does with a listing depends only on that
listing's fetches and price events, and on the newest load time in the mart, of which there is one a
day.  So these times are found first, and then every listing is followed through its own days.
"""

from __future__ import annotations

import datetime as dt
import heapq
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from estatelake.operators.ranking import top_up_sample
from estatelake.operators.stats import materialize
from estatelake.plans.history import ASKING_STATUS, PORTAL_SOURCE, SOLD_STATUS
from estatelake.plans.mart import MART_COLUMNS, MART_SQL, STAGED_FIELDS, check_mart_contract
from estatelake.plans.quality import LISTING_STATUSES
from estatelake.sources.catalog import Catalog
from estatelake.sources.store import ConstraintViolation, Store

# What each built table is made from.
BUILT_FROM = {
    "stg_listings": ["listing_details"],
    "stg_price_history": ["price_history"],
    "listings_enriched": ["stg_listings", "stg_price_history"],
    "listings_mart": ["listings_enriched"],
    "sample_listings": ["listings_mart"],
}


def upstream(table: str, built_from: Mapping[str, list[str]] = BUILT_FROM) -> set[str]:
    """A table and all that it is made from, directly or not."""
    return {table}.union(*(upstream(source, built_from) for source in built_from.get(table, ())))


BLOCKED_SQL = """
WITH builds AS (
  SELECT invocation_id, min(created_at) AS started_at,
         collect_set(CASE WHEN status IN ('fail', 'error') THEN table_name END) AS failed
  FROM {check_results} GROUP BY invocation_id HAVING min(created_at) IS NOT NULL),
states AS (
  SELECT b.invocation_id, t.table_name, b.started_at, array_intersect(t.upstream, b.failed) AS blocked_by
  FROM builds b LATERAL VIEW inline(array({tables})) t AS table_name, upstream),
numbered AS (      -- one row for each build of a table
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY started_at, invocation_id) AS n FROM states)
SELECT invocation_id, table_name, started_at, blocked_by,
       CAST(n - coalesce(max(CASE WHEN size(blocked_by) = 0 THEN n END) OVER so_far, 0) AS BIGINT) AS missed_builds,
       max(CASE WHEN size(blocked_by) = 0 THEN started_at END) OVER so_far AS last_refreshed_at
FROM numbered
WINDOW so_far AS (PARTITION BY table_name ORDER BY n)
"""

BLOCKED_DUCKDB = """
WITH upstream(table_name, source) AS (VALUES
  ('stg_listings', 'stg_listings'), ('stg_listings', 'listing_details'),
  ('stg_price_history', 'stg_price_history'), ('stg_price_history', 'price_history'),
  ('listings_enriched', 'listings_enriched'), ('listings_mart', 'listings_mart'), ('sample_listings', 'sample_listings')),
lineage AS (
  SELECT * FROM upstream
  UNION ALL SELECT t, s FROM (VALUES ('listings_enriched'), ('listings_mart'), ('sample_listings')) a(t),
    (VALUES ('stg_listings'), ('stg_price_history'), ('listing_details'), ('price_history')) b(s)
  UNION ALL VALUES ('listings_mart', 'listings_enriched'), ('sample_listings', 'listings_enriched'),
    ('sample_listings', 'listings_mart')),
builds AS (SELECT invocation_id, min(created_at) AS started_at FROM check_results
           GROUP BY invocation_id HAVING min(created_at) IS NOT NULL),
states AS (
  SELECT b.invocation_id, l.table_name, b.started_at,
         coalesce(list_sort(list(DISTINCT l.source) FILTER (WHERE r.status IS NOT NULL)), []) AS blocked_by
  FROM builds b CROSS JOIN lineage l
  LEFT JOIN check_results r ON r.invocation_id = b.invocation_id AND r.table_name = l.source
                            AND r.status IN ('fail', 'error')
  GROUP BY ALL)
SELECT invocation_id, table_name, started_at, blocked_by,
       (SELECT count(*) FROM states p WHERE p.table_name = s.table_name
          AND (p.started_at, p.invocation_id) <= (s.started_at, s.invocation_id)
          AND NOT EXISTS (SELECT 1 FROM states q WHERE q.table_name = s.table_name AND len(q.blocked_by) = 0
                          AND (q.started_at, q.invocation_id) >= (p.started_at, p.invocation_id)
                          AND (q.started_at, q.invocation_id) <= (s.started_at, s.invocation_id))) AS missed_builds,
       (SELECT max(started_at) FROM states p WHERE p.table_name = s.table_name AND len(p.blocked_by) = 0
          AND (p.started_at, p.invocation_id) <= (s.started_at, s.invocation_id)) AS last_refreshed_at
FROM states s
"""


def blocked_table_refreshes(spark: SparkSession, base: str) -> DataFrame:
    """Per build and built table: which failed tables kept it from being refreshed, how many builds
    in a row it has missed and when it was last refreshed."""
    tables = ", ".join(f"struct('{table}', array({', '.join(repr(t) for t in sorted(upstream(table)))}))"
                       for table in BUILT_FROM)
    return Catalog(spark, base).sql(BLOCKED_SQL, tables=tables)


# ---------------------------------------------------------------- publishing behind checks

def publish(store: Store, tables: Mapping[str, Callable[[], DataFrame]], built_from: Mapping[str, list[str]],
            checks: Mapping[str, Mapping[str, str]]) -> dict[str, list[str]]:
    """Replace ``tables`` (each by a function that makes it) in the given order and log all checks.

    A table whose checks fail keeps its old state, and so does every table made from it; all others
    are refreshed.  Returns the tables that were held back with the failed ones to blame.
    """
    failed, held, log = set(), {}, []
    for table, make in tables.items():
        blame = sorted(failed & upstream(table, built_from))
        if not blame:
            names = {f"not_null_{c}" for c in store.required(table)} | set(checks.get(table, ()))
            broken = {}
            try:
                store.replace(table, make(), checks.get(table))
            except ConstraintViolation as violation:
                broken = violation.broken
                failed.add(table)
                blame = [table]
            log += [(name, table, "fail" if name in broken else "pass", broken.get(name, 0))
                    for name in sorted(names | set(broken))]
        if blame:
            held[table] = blame
    if log:
        store.log_checks(log)
    return held


def publish_mart(spark: SparkSession, base: str, store: Store, sample_size: int = 100) -> dict[str, list[str]]:
    """Publish the price history, the listings mart and the rating sample behind their checks."""
    cat = Catalog(spark, base)
    accepted = ", ".join(f"'{status}'" for status in LISTING_STATUSES)

    def mart() -> DataFrame:
        found = cat.table("listings_mart")
        check_mart_contract(found)
        return found

    return publish(store, {
        "price_history": lambda: cat.table("history_table"), "listings_mart": mart,
        "sample_listings": lambda: top_up_sample(store.read("sample_listings"), store.read("listings_mart"),
                                                 "global_id", sample_size)},
        {"listings_mart": ["price_history"], "sample_listings": ["listings_mart"]},
        {"listings_mart": {"accepted_values_status": f"status IN ({accepted})"}})


# ---------------------------------------------------------------- daily builds of the mart

# The newest successful fetch of each listing on each day, and the constraint that it breaks.
DAILY_FETCHES_SQL = """
SELECT global_id, day, w.* FROM (
  SELECT global_id, to_date(fetched_at) AS day,
         min_by(struct(fetch_id, unix_micros(fetched_at) AS loaded_at,
                       CASE WHEN city IS NULL THEN 'not_null_city' WHEN offering_type IS NULL THEN 'not_null_offering_type'
                            WHEN status IS NULL THEN 'not_null_status' END AS broken),
                struct(-unix_micros(fetched_at), status IS NULL, status, -fetch_id)) AS w
  FROM {detail_fetches}
  WHERE error IS NULL AND global_id IS NOT NULL AND requested_id <> '' AND fetched_at IS NOT NULL
  GROUP BY global_id, to_date(fetched_at))
"""

# Asking and sold events of each listing and day.  Only the greatest date text can be the latest event
# later on (none counts as the greatest), so one row for each source is left: its last fetch, or, where
# a missing part of the key keeps all events apart, the dearest.
DAILY_PRICES_SQL = f"""
SELECT global_id, day, kind, source, w.* FROM (
  SELECT global_id, to_date(fetched_at) AS day, kind, source,
         max_by(struct(date, price), struct(date, fetched_at, fetch_id, price)) AS w
  FROM {{events}} WHERE date IS NOT NULL AND source IS NOT NULL GROUP BY global_id, to_date(fetched_at), kind, source
  UNION ALL
  SELECT global_id, to_date(fetched_at), kind, NULL, max_by(struct(date, price), struct(date IS NULL, date, price))
  FROM {{events}} WHERE date IS NULL OR source IS NULL GROUP BY global_id, to_date(fetched_at), kind)
"""
PRICE_EVENTS_SQL = f"""
(SELECT *, status AS kind FROM {{price_events}}
 WHERE global_id IS NOT NULL AND fetched_at IS NOT NULL
   AND (status = '{SOLD_STATUS}' OR (status = '{ASKING_STATUS}' AND source = '{PORTAL_SOURCE}')))
"""

BUILD_CHANGES = ("global_id string, day date, taken int, rejected int, mart_rows int, sold int, outdated int, "
                 "fetch_id bigint, broken string, latest_asking_price bigint, latest_asking_date string, "
                 "sold_price bigint, sold_date string")


def _latest(events: dict) -> tuple[int | None, str | None]:
    """Price and date text of the latest of some events (see ``DAILY_PRICES_SQL``)."""
    if not events:
        return None, None
    date, price = max(events.values(), key=_rank)
    return price, date


def _rank(event: tuple) -> tuple:
    date, price = event
    return date is None, date or "", price is not None, price or 0


def follow_builds(rows: Iterable[dict], days: list[dt.date], marks: list[int | None]) -> Iterator[tuple]:
    """What each daily build changes for one listing, as the columns of ``BUILD_CHANGES`` after the first.

    ``rows`` are the listing's daily fetches (``kind`` is null) and price events, ``days`` all builds and
    ``marks`` the newest load time in the mart after each.  The first five columns hold the change of a
    level against the build before; the others describe the fetch that a build takes for the first time.
    """
    own: dict[int, list[dict]] = {}
    for row in rows:
        own.setdefault(bisect_left(days, row["day"]), []).append(row)
    prices: dict[str, dict] = {ASKING_STATUS: {}, SOLD_STATUS: {}}
    row = held = None                      # the newest fetch, and the prices of the listing's row in the mart
    level, done, ahead = (0,) * 5, -1, list(own)
    heapq.heapify(ahead)
    while ahead:
        at = heapq.heappop(ahead)
        if at == done or at == len(days):
            continue
        done, new = at, None
        for event in own.get(at, ()):
            if event["kind"] is None:
                row = new = event
                continue
            known, found = prices[event["kind"]], (event["date"], event["price"])
            before = known.get(event["source"])
            if event["source"] is None:
                known[None] = max(found, before or found, key=_rank)
            elif before is None or found[0] >= before[0]:
                known[event["source"]] = found
        now = (*_latest(prices[ASKING_STATUS]), *_latest(prices[SOLD_STATUS]))
        mark = marks[at - 1] if at else None
        taken = row is not None and (new is not None or mark is None or row["loaded_at"] > mark)
        if taken and not row["broken"]:
            held = now
        levels = (int(taken), int(taken and row["broken"] is not None), int(held is not None),
                  int(held is not None and held[2] is not None),
                  int(held is not None and (held[0], held[2]) != (now[0], now[2])))
        if levels != level or new:
            yield (days[at], *(a - b for a, b in zip(levels, level)), row["fetch_id"] if taken else None,
                   row["broken"] if taken else None, *now)
        level = levels
        if taken or at in own:
            heapq.heappush(ahead, at + 1)  # a rejected row is taken again until the mark passes it


def follow_all_builds(rows: DataFrame, days: list[dt.date], marks: list[int | None]) -> DataFrame:
    """The changes of all listings (``BUILD_CHANGES``) from their daily fetches and price events."""
    from pyspark.sql import types as T
    from pyspark.sql.pandas.types import to_arrow_schema
    schema = to_arrow_schema(T._parse_datatype_string(BUILD_CHANGES))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for global_id, own in groupby((row for batch in batches for row in batch.to_pylist()), itemgetter("global_id")):
            found.extend((global_id, *change) for change in follow_builds(own, days, marks))
            if len(found) >= 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)
                found = []
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)

    return rows.repartition("global_id").sortWithinPartitions("global_id").mapInArrow(follow, BUILD_CHANGES)


BUILDS_SQL = """
WITH changes AS (
  SELECT day, sum(taken) AS taken, sum(rejected) AS rejected, sum(mart_rows) AS mart_rows, sum(sold) AS sold,
         sum(outdated) AS outdated FROM {build_changes} GROUP BY day)
SELECT d.day, coalesce(sum(taken) OVER so_far, 0) AS taken, coalesce(sum(rejected) OVER so_far, 0) AS rejected,
       coalesce(sum(mart_rows) OVER so_far, 0) AS mart_rows, coalesce(sum(sold) OVER so_far, 0) AS sold,
       coalesce(sum(outdated) OVER so_far, 0) AS outdated
FROM {build_days} d LEFT JOIN changes c ON d.day = c.day
WINDOW so_far AS (ORDER BY d.day)      -- one row for each day
"""


def mart_build_replay(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """One row per day of fetches: source rows that the incremental build takes and rejects, and the
    mart afterwards: its rows, those sold and those whose prices are out of date.

    A build takes the rows loaded after the newest one in the mart.  Rows without a city, offering type
    or status are set aside.  Starts from an empty mart; the final mart, the rejected rows, the checks
    of every build and the rating sample are written to ``store`` (by default a database of the folder).
    """
    cat, store = Catalog(spark, base), store or Store(spark, f"builds_{Catalog(spark, base).tag}")
    cat.register("daily_fetches", materialize(cat.sql(DAILY_FETCHES_SQL), "daily-fetches"))
    days = cat.sql("""
        SELECT day, max(mark) OVER (ORDER BY day) AS mark FROM (
          SELECT day, max(mark) AS mark FROM (
            SELECT to_date(fetched_at) AS day, NULL AS mark FROM {listing_records}
            UNION ALL SELECT to_date(fetched_at), NULL FROM {price_events}
            UNION ALL SELECT day, CASE WHEN broken IS NULL THEN loaded_at END FROM {daily_fetches})
          WHERE day IS NOT NULL GROUP BY day) ORDER BY day""").collect()
    prices = cat.sql(DAILY_PRICES_SQL, events=cat.render(PRICE_EVENTS_SQL))
    changes = follow_all_builds(cat.table("daily_fetches").unionByName(prices, allowMissingColumns=True),
                                [d["day"] for d in days], [d["mark"] for d in days])
    cat.register("build_changes", materialize(changes, "build-changes"))
    cat.register("build_days", spark.createDataFrame([(d["day"],) for d in days], "day date"))

    # each listing's row is its last accepted fetch with the prices of that day
    cat.register("mart_rows", cat.sql("""
        SELECT f.*, f.fetched_at AS ingested_at, b.latest_asking_price, b.latest_asking_date, b.sold_price, b.sold_date
        FROM {detail_fetches} f JOIN (
          SELECT w.* FROM (SELECT max_by(struct(*), day) AS w FROM {build_changes}
                           WHERE fetch_id IS NOT NULL AND broken IS NULL GROUP BY global_id)) b
        ON f.fetch_id = b.fetch_id"""))
    mart = cat.sql(MART_SQL.format(
        staged=", ".join(f"'{c}', {c}" for c in STAGED_FIELDS), details="{mart_rows}", asking="{mart_rows}",
        sold="(SELECT global_id, sold_price, sold_date FROM {mart_rows})", mart_columns=", ".join(MART_COLUMNS)))
    check_mart_contract(mart)
    written = store.replace("listings_mart", mart)
    rejected = materialize(cat.sql("SELECT DISTINCT global_id, fetch_id, broken, min(day) OVER (PARTITION BY fetch_id) AS day "
                                   "FROM {build_changes} WHERE broken IS NOT NULL"), "rejected-listings")
    store.replace("rejected_listings", rejected)
    rejected.createOrReplaceTempView(cat.name("rejected_listings"))
    names = ", ".join(f"'not_null_{c}'" for c in ("city", "offering_type", "status"))
    store.replace("check_results", cat.sql(f"""
        SELECT xxhash64(d.day, check_id) AS result_id, CAST(d.day AS STRING) AS invocation_id, check_id,
               'listings_mart' AS table_name, substring(check_id, 10) AS column_name, 'not_null' AS check_type,
               CASE WHEN count(r.broken) = 0 THEN 'pass' ELSE 'warn' END AS status, count(r.broken) AS failures,
               CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY AS created_at
        FROM (SELECT day, explode(array({names})) AS check_id FROM {{build_days}}) d
        LEFT JOIN {cat.name('rejected_listings')} r ON r.day = d.day AND r.broken = d.check_id
        GROUP BY d.day, check_id"""))
    store.replace("sample_listings", top_up_sample(store.read("sample_listings"), written, "global_id"))
    return cat.sql(BUILDS_SQL)
