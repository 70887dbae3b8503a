"""What the hourly ingestion fetches next, and the lifecycle links between its tables.

The search table decides which listings are alive; the detail and history tables are refreshed
only for those.  All worklists are anti- and semi-joins on ``global_id`` between the keyed
tables, so they plan as hash joins with no driver-side loops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from estatelake.plans.details import detail_table_sql
from estatelake.plans.search import HITS_DUCKDB, SEARCH_TABLE_SQL, search_table_sql
from estatelake.sources.catalog import Catalog, ts_literal

# Default time of the history worklist: the newest load over the three raw sources.
LATEST_LOAD = """greatest(
  (SELECT max(fetched_at) FROM {search_pages}),
  (SELECT max(fetched_at) FROM {listing_records}),
  (SELECT max(fetched_at) FROM {price_events}))"""


# Tests state the stale cascade and the detail worklist in DuckDB SQL over the raw tables.
# This prefix adds each listing's search state (active unless last seen more than seven days
# before the newest stored response) and the detail keys with their last fetch time.
SEARCH_AND_DETAILS_DUCKDB = HITS_DUCKDB + """,
search AS (
  SELECT CAST(listing_id AS VARCHAR) AS global_id,
         NOT (max(fetched_at) < (SELECT max(fetched_at) FROM search_pages) - INTERVAL 7 DAY) AS is_active
  FROM hits WHERE listing_id IS NOT NULL GROUP BY listing_id),
fetches AS (
  SELECT fetch_id, global_id, property_details.status AS status, fetched_at,
         urls."full" AS url, address.title AS title, address.postcode AS postcode
  FROM listing_records
  WHERE error IS NULL AND global_id IS NOT NULL AND requested_id IS NOT NULL AND requested_id <> ''
  QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1),
details AS (
  SELECT global_id, status, fetched_at AS last_fetched_at, url, title, postcode
  FROM fetches WHERE status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY global_id, status
                             ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC) = 1
  UNION ALL
  SELECT global_id, status, fetched_at, url, title, postcode FROM fetches WHERE status IS NULL)
"""

CASCADE_STALE_DUCKDB = SEARCH_AND_DETAILS_DUCKDB + """
SELECT d.global_id, d.status, d.last_fetched_at
FROM details d JOIN search s ON d.global_id = s.global_id
WHERE NOT s.is_active
"""

DETAIL_WORKLIST_DUCKDB = SEARCH_AND_DETAILS_DUCKDB + """
SELECT s.global_id FROM search s
WHERE s.is_active
  AND (NOT EXISTS (SELECT 1 FROM details d WHERE d.global_id = s.global_id)
       OR EXISTS (SELECT 1 FROM details d JOIN search x ON d.global_id = x.global_id
                  WHERE d.global_id = s.global_id AND NOT x.is_active))
"""

# One time for the history worklist: the newest load over the three sources; the search state
# is taken at that time too.
HISTORY_WORKLIST_DUCKDB = HITS_DUCKDB + """,
now AS (
  SELECT greatest((SELECT max(fetched_at) FROM search_pages),
                  (SELECT max(fetched_at) FROM listing_records),
                  (SELECT max(fetched_at) FROM price_events)) AS t),
active AS (
  SELECT CAST(listing_id AS VARCHAR) AS global_id FROM hits WHERE listing_id IS NOT NULL
  GROUP BY listing_id
  HAVING NOT (max(fetched_at) < (SELECT t FROM now) - INTERVAL 7 DAY)),
fetches AS (
  SELECT fetch_id, global_id, property_details.status AS status, fetched_at,
         urls."full" AS url, address.title AS title, address.postcode AS postcode
  FROM listing_records
  WHERE error IS NULL AND global_id IS NOT NULL AND requested_id IS NOT NULL AND requested_id <> ''
  QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1),
details AS (
  SELECT global_id, url, title, postcode FROM fetches WHERE status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY global_id, status
                             ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC) = 1
  UNION ALL
  SELECT global_id, url, title, postcode FROM fetches WHERE status IS NULL),
last AS (
  SELECT global_id, max(fetched_at) AS last_at FROM price_events
  WHERE global_id IS NOT NULL GROUP BY global_id)
SELECT DISTINCT d.global_id, d.url, d.title, d.postcode
FROM details d
WHERE d.global_id IN (SELECT global_id FROM active)
  AND (d.global_id NOT IN (SELECT global_id FROM last)
       OR (SELECT l.last_at FROM last l WHERE l.global_id = d.global_id)
          < (SELECT t FROM now) - INTERVAL 7 DAY)
"""


def cascade_stale_details(spark: SparkSession, base: str, now: dt.datetime | None = None) -> DataFrame:
    """Detail rows whose listing is inactive in search at ``now`` (and so are marked stale)."""
    cat = Catalog(spark, base)
    return cat.sql(f"""
        SELECT d.global_id, d.status, d.last_fetched_at
        FROM {cat.view('detail_upsert')} d
        LEFT SEMI JOIN (SELECT global_id FROM {search_table_sql(cat, now)} WHERE NOT is_active) s
          ON d.global_id = s.global_id""")


def detail_worklist(spark: SparkSession, base: str, now: dt.datetime | None = None) -> DataFrame:
    """Active listings lacking any detail row or having any stale one."""
    cat = Catalog(spark, base)
    details = cat.view("detail_table") if now is None else detail_table_sql(cat, now)
    return cat.sql(f"""
        SELECT s.global_id
        FROM {search_table_sql(cat, now)} s
        LEFT JOIN (SELECT global_id, bool_or(is_stale) AS any_stale FROM {details}
                   GROUP BY global_id) d ON s.global_id = d.global_id
        WHERE s.is_active AND (d.global_id IS NULL OR d.any_stale)""")


def history_worklist(spark: SparkSession, base: str, now: dt.datetime | None = None,
                     staleness_days: int = 7) -> DataFrame:
    """Active listings whose history is missing or older than ``staleness_days``, once per
    distinct (global_id, url, title, postcode) of their detail rows.  One ``now`` (by default
    the newest load over the three sources) decides both activity in search and staleness."""
    cat = Catalog(spark, base)
    at = ts_literal(now) if now is not None else cat.render(LATEST_LOAD)
    details = cat.view("detail_upsert")
    return cat.sql(f"""
        WITH last AS (SELECT global_id, max(ingested_at) AS last_at FROM {{history_table}}
                      GROUP BY global_id)
        SELECT DISTINCT d.global_id, d.url, d.title, d.postcode
        FROM {details} d
        LEFT SEMI JOIN (SELECT global_id FROM ({cat.render(SEARCH_TABLE_SQL, now=at)}) WHERE is_active) s
          ON d.global_id = s.global_id
        LEFT JOIN last h ON d.global_id = h.global_id
        WHERE h.global_id IS NULL OR h.last_at < {at} - make_dt_interval({int(staleness_days)})""")


def refetch_all_worklists(spark: SparkSession, base: str) -> DataFrame:
    """Full-refresh worklists: every listing id of the search table for details and every
    distinct address tuple of the detail table for histories, active or not."""
    return Catalog(spark, base).sql("""
        SELECT DISTINCT 'detail' AS kind, global_id, CAST(NULL AS STRING) AS url,
               CAST(NULL AS STRING) AS title, CAST(NULL AS STRING) AS postcode
        FROM {search_table}
        UNION ALL
        SELECT DISTINCT 'history' AS kind, global_id, url, title, postcode FROM {detail_upsert}""")


# Fields of a search result that tell that the stored details are out of date, with their mart column.
COMPARED_FIELDS = {"bedrooms": "bedrooms", "energy_label": "energy_label", "living_area": "living_area",
                   "price": "current_price", "rooms": "rooms"}


def outdated_details_worklist(spark: SparkSession, base: str, now: dt.datetime | None = None) -> DataFrame:
    """Active listings that a search after their last detail fetch shows with another price or
    feature, with the names of the ``changed`` fields.  A field that the search lacks is no change;
    energy labels compare without case and surrounding white space."""
    cat = Catalog(spark, base)
    label = "nullif(upper(regexp_replace({0}, '(?U)^\\\\s+|\\\\s+$', '')), '')"
    sides = {name: (f"s.{name}", f"m.{column}") for name, column in COMPARED_FIELDS.items()}
    sides["energy_label"] = tuple(label.format(side) for side in sides["energy_label"])
    changed = ", ".join(f"CASE WHEN {seen} IS NOT NULL AND NOT ({seen} <=> {stored}) THEN '{name}' END"
                        for name, (seen, stored) in sides.items())
    return cat.sql(f"""
        SELECT * FROM (
          SELECT s.global_id, array_compact(array({changed})) AS changed, m.current_price AS stored_price,
                 s.price AS seen_price, m.ingested_at AS stored_at, s.last_seen_at
          FROM {search_table_sql(cat, now)} s JOIN {{listings_mart}} m ON s.global_id = m.global_id
          WHERE s.is_active AND s.last_seen_at > m.ingested_at)
        WHERE size(changed) > 0""")
