"""Search responses: parsing, the keyed search table, paging and search analytics.

Stored responses of the listing site's search are parsed once with a declared schema.
Responses that are not HTTP 200 or whose body does not parse are set aside with their
``response_id`` and a reason; everything else becomes one typed row per hit.  The search table
keeps the last hit of every listing and expires listings unseen for seven days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators.gaps import gap_sessions
from estatelake.sources.catalog import Catalog, derived, ts_literal
from estatelake.sources.tables import SPECS

# Declared schema of a search response body.
HIT_SOURCE = (
    "struct<id: bigint, object_detail_page_relative_url: string, offering_type: array<string>, "
    "address: struct<title: string, street_name: string, house_number: string, "
    "postal_code: string, city: string, municipality: string, neighbourhood: string, "
    "province: string>, price: struct<selling_price: array<bigint>>, floor_area: array<int>, "
    "number_of_rooms: int, number_of_bedrooms: int, object_type: array<string>, "
    "construction_type: array<string>, energy_label: string, publish_date: string, "
    "agent: array<struct<id: string, name: string>>, thumbnail_id: array<string>>"
)
BODY_SCHEMA = (
    f"hits struct<total: struct<value: bigint>, hits: array<struct<_id: string, _source: {HIT_SOURCE}>>>, "
    "_corrupt_record string"
)

# Distinct stored responses with the parsed body and why a response is rejected (NULL: usable).
RESPONSES_SQL = f"""
SELECT response_id, search_id, run_at, page, fetched_at, http_status, b,
       CASE WHEN http_status <> 200 THEN 'http_status'
            WHEN b IS NULL THEN 'unparseable' END AS reason
FROM (
  SELECT response_id, search_id, run_at, page, fetched_at, http_status,
         -- only text that is no JSON is set aside; a field of another type is NULL
         CASE WHEN try_parse_json(body) IS NOT NULL THEN from_json(body, '{BODY_SCHEMA}',
                   map('mode', 'PERMISSIVE', 'columnNameOfCorruptRecord', '_corrupt_record')) END AS b
  FROM (SELECT DISTINCT * FROM {{search_pages}})
)
"""

# One typed row per hit element of a usable response.
HITS_SQL = """
SELECT r.response_id, r.search_id, r.run_at, r.page, r.fetched_at,
       CAST(e.pos AS INT) AS pos,
       e.h._id AS hit_id,
       e.h._source.id AS listing_id,
       e.h._source.object_detail_page_relative_url AS url,
       get(e.h._source.offering_type, 0) AS offering_type,
       get(e.h._source.object_type, 0) AS object_type,
       get(e.h._source.construction_type, 0) AS construction_type,
       e.h._source.address.title AS title,
       e.h._source.address.street_name AS street_name,
       e.h._source.address.house_number AS house_number,
       e.h._source.address.postal_code AS postal_code,
       e.h._source.address.city AS city,
       e.h._source.address.municipality AS municipality,
       e.h._source.address.neighbourhood AS neighbourhood,
       e.h._source.address.province AS province,
       get(e.h._source.price.selling_price, 0) AS price,
       get(e.h._source.floor_area, 0) AS living_area,
       e.h._source.number_of_rooms AS rooms,
       e.h._source.number_of_bedrooms AS bedrooms,
       e.h._source.energy_label AS energy_label,
       e.h._source.publish_date AS publish_date,
       get(e.h._source.agent, 0).id AS agent_id,
       get(e.h._source.agent, 0).name AS agent_name,
       CASE WHEN e.h._source.thumbnail_id IS NULL THEN 0
            ELSE size(e.h._source.thumbnail_id) END AS thumbnail_count,
       to_json(e.h, map('ignoreNullFields', 'false')) AS raw_json
FROM {search_responses} r
LATERAL VIEW posexplode(r.b.hits.hits) e AS pos, h
WHERE r.reason IS NULL
"""

HIT_COLUMNS = (
    "response_id, pos, hit_id, listing_id, url, offering_type, object_type, construction_type, "
    "title, street_name, house_number, postal_code, city, municipality, neighbourhood, province, "
    "price, living_area, rooms, bedrooms, energy_label, publish_date, agent_id, agent_name, "
    "thumbnail_count"
)

# Tests state the hit-based queries in DuckDB SQL over the raw tables.  This prefix parses the
# stored responses with DuckDB's JSON reader into the same typed hit rows ("hits").
HITS_DUCKDB = """
WITH responses AS (
  SELECT response_id, search_id, run_at, fetched_at,
         json_transform(body, '{"hits": {"hits": [{"_id": "VARCHAR", "_source": {
           "id": "BIGINT", "object_detail_page_relative_url": "VARCHAR",
           "offering_type": ["VARCHAR"], "object_type": ["VARCHAR"],
           "construction_type": ["VARCHAR"],
           "address": {"title": "VARCHAR", "street_name": "VARCHAR", "house_number": "VARCHAR",
                       "postal_code": "VARCHAR", "city": "VARCHAR", "municipality": "VARCHAR",
                       "neighbourhood": "VARCHAR", "province": "VARCHAR"},
           "price": {"selling_price": ["BIGINT"]}, "floor_area": ["INTEGER"],
           "number_of_rooms": "INTEGER", "number_of_bedrooms": "INTEGER",
           "energy_label": "VARCHAR", "publish_date": "VARCHAR",
           "agent": [{"id": "VARCHAR", "name": "VARCHAR"}], "thumbnail_id": ["VARCHAR"]}}]}}') AS b
  FROM (SELECT DISTINCT * FROM search_pages)
  WHERE http_status = 200 AND json_valid(body)),
elements AS (
  SELECT response_id, search_id, run_at, fetched_at, unnest(b.hits.hits) AS h,
         unnest(range(len(b.hits.hits))) AS pos
  FROM responses),
hits AS (
  SELECT response_id, search_id, run_at, fetched_at, CAST(pos AS INTEGER) AS pos,
         h._id AS hit_id, h._source.id AS listing_id,
         h._source.object_detail_page_relative_url AS url,
         h._source.offering_type[1] AS offering_type, h._source.object_type[1] AS object_type,
         h._source.construction_type[1] AS construction_type,
         h._source.address.title AS title, h._source.address.street_name AS street_name,
         h._source.address.house_number AS house_number,
         h._source.address.postal_code AS postal_code, h._source.address.city AS city,
         h._source.address.municipality AS municipality,
         h._source.address.neighbourhood AS neighbourhood,
         h._source.address.province AS province,
         h._source.price.selling_price[1] AS price, h._source.floor_area[1] AS living_area,
         h._source.number_of_rooms AS rooms, h._source.number_of_bedrooms AS bedrooms,
         h._source.energy_label AS energy_label, h._source.publish_date AS publish_date,
         h._source.agent[1].id AS agent_id, h._source.agent[1].name AS agent_name,
         CAST(coalesce(len(h._source.thumbnail_id), 0) AS INTEGER) AS thumbnail_count
  FROM elements)
"""

PARSE_HITS_DUCKDB = HITS_DUCKDB + """
SELECT response_id, pos, hit_id, listing_id, url, offering_type, object_type, construction_type,
       title, street_name, house_number, postal_code, city, municipality, neighbourhood, province,
       price, living_area, rooms, bedrooms, energy_label, publish_date, agent_id, agent_name,
       thumbnail_count
FROM hits
"""

HIT_FREQUENCY_DUCKDB = HITS_DUCKDB + """
SELECT CAST(listing_id AS VARCHAR) AS global_id, count(*) AS hits,
       count(DISTINCT CASE WHEN search_id IS NOT NULL AND run_at IS NOT NULL
                           THEN search_id || chr(0) || CAST(run_at AS VARCHAR) END) AS runs,
       count(DISTINCT search_id) AS searches, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen
FROM hits WHERE listing_id IS NOT NULL GROUP BY listing_id
"""

ACTIVE_SUPPLY_DUCKDB = HITS_DUCKDB + """,
firsts AS (
  SELECT listing_id, min(CAST(fetched_at AS DATE)) AS first_day
  FROM hits WHERE listing_id IS NOT NULL GROUP BY listing_id)
SELECT CAST(h.fetched_at AS DATE) AS day, upper(trim(h.city)) AS city,
       count(DISTINCT h.listing_id) AS seen,
       count(DISTINCT CASE WHEN CAST(h.fetched_at AS DATE) = f.first_day THEN h.listing_id END) AS new
FROM hits h JOIN firsts f ON h.listing_id = f.listing_id
GROUP BY CAST(h.fetched_at AS DATE), upper(trim(h.city))
"""

VISIBILITY_SPELLS_DUCKDB = HITS_DUCKDB + """,
times AS (
  SELECT CAST(listing_id AS VARCHAR) AS global_id, fetched_at, count(*) AS n
  FROM hits WHERE listing_id IS NOT NULL AND fetched_at IS NOT NULL
  GROUP BY listing_id, fetched_at),
gaps AS (
  SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (
              PARTITION BY global_id ORDER BY fetched_at)) AS since_previous
  FROM times),
numbered AS (
  SELECT *, sum(CASE WHEN since_previous IS NULL OR since_previous > 604800000000
                     THEN 1 ELSE 0 END)
              OVER (PARTITION BY global_id ORDER BY fetched_at ROWS UNBOUNDED PRECEDING) AS spell
  FROM gaps)
SELECT global_id, CAST(spell AS INTEGER) AS spell, min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at, sum(n) AS hits
FROM numbered GROUP BY global_id, spell
"""

EXPIRED_DUCKDB = HITS_DUCKDB + """
SELECT CAST(listing_id AS VARCHAR) AS global_id, max(fetched_at) AS last_seen_at, TRUE AS was_active
FROM hits WHERE listing_id IS NOT NULL GROUP BY listing_id
HAVING max(fetched_at) < (SELECT max(fetched_at) FROM search_pages) - INTERVAL 7 DAY
"""

HEAVY_HITTERS_DUCKDB = HITS_DUCKDB + """
SELECT CAST(listing_id AS VARCHAR) AS global_id, count(*) AS est_hits
FROM hits WHERE listing_id IS NOT NULL GROUP BY listing_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM hits)
"""

SEARCH_NEWS_DUCKDB = HITS_DUCKDB + """,
found AS (
  SELECT search_id, run_at, CAST(listing_id AS VARCHAR) AS global_id, price
  FROM hits WHERE listing_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY search_id, run_at, listing_id
                             ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1),
compared AS (
  SELECT f.*, EXISTS (SELECT 1 FROM found e WHERE e.search_id = f.search_id AND e.global_id = f.global_id
                      AND e.run_at < f.run_at) AS known,
         (SELECT max_by(e.price, e.run_at) FROM found e WHERE e.search_id = f.search_id
          AND e.global_id = f.global_id AND e.run_at < f.run_at AND e.price IS NOT NULL) AS previous_price
  FROM found f)
SELECT search_id, run_at, global_id,
       CASE WHEN NOT known THEN 'new' WHEN price < previous_price THEN 'cheaper' ELSE 'dearer' END AS kind,
       previous_price, price
FROM compared WHERE NOT known OR price <> previous_price
"""

# Default time of the search jobs: the newest stored response.
SEARCH_NOW = "(SELECT max(fetched_at) FROM {search_pages})"

# The row of the search table that a hit makes, without and with the hit as JSON text.  Most jobs
# read no JSON, and Spark does not prune a field of a struct that ``max_by`` carries.
SEARCH_ROW = """'global_id', global_id, 'title', title, 'city', city, 'postcode', postal_code,
           'province', province, 'neighbourhood', neighbourhood, 'price', price,
           'living_area', living_area, 'plot_area', CAST(NULL AS INT), 'bedrooms', bedrooms,
           'rooms', rooms, 'energy_label', energy_label, 'object_type', object_type,
           'offering_type', offering_type, 'construction_type', construction_type,
           'publish_date', publish_date, 'broker_id', coalesce(agent_id, ''),
           'broker_name', agent_name, 'ingested_at', fetched_at, 'last_seen_at', fetched_at"""
SEARCH_ROW_FULL = SEARCH_ROW + ", 'raw_json', raw_json"

# The hits that count for the search table.
KEYED_HITS = "(SELECT *, CAST(listing_id AS STRING) AS global_id FROM {search_hits} WHERE listing_id IS NOT NULL)"

# The search table before expiry: the last hit of each listing by fetch time, response, position.
SEARCH_UPSERT_SQL = f"""
SELECT w.* FROM (
  SELECT max_by(named_struct({{row}}), struct(fetched_at, response_id, pos)) AS w
  FROM {KEYED_HITS} GROUP BY global_id)
"""

SEARCH_COLUMNS = ("global_id, title, city, postcode, province, neighbourhood, price, living_area, plot_area, "
                  "bedrooms, rooms, energy_label, object_type, offering_type, construction_type, "
                  "publish_date, broker_id, broker_name, ingested_at, last_seen_at")

SEARCH_TABLE_SQL = f"""
SELECT {SEARCH_COLUMNS}, NOT (last_seen_at < {{now}} - INTERVAL 7 DAYS) AS is_active
FROM {{search_upsert}}
"""


@derived("search_responses")
def _responses(cat: Catalog) -> str:
    return RESPONSES_SQL


@derived("search_hits")
def _hits(cat: Catalog) -> str:
    return HITS_SQL


@derived("search_upsert")
def _upsert(cat: Catalog) -> str:
    return cat.render(SEARCH_UPSERT_SQL, row=SEARCH_ROW)


@derived("search_upsert_full")
def _upsert_full(cat: Catalog) -> str:
    return cat.render(SEARCH_UPSERT_SQL, row=SEARCH_ROW_FULL)


@derived("search_table")
def _search_table(cat: Catalog) -> str:
    return cat.render(SEARCH_TABLE_SQL, now=cat.render(SEARCH_NOW))


def now_sql(cat: Catalog, now: dt.datetime | None, default: str = SEARCH_NOW) -> str:
    return ts_literal(now) if now is not None else cat.render(default)


def search_table_sql(cat: Catalog, now: dt.datetime | None = None, days: int = 7) -> str:
    """A FROM-clause source for the search table at ``now``: the shared view by default."""
    if now is None and days == 7:
        return cat.view("search_table")
    body = SEARCH_TABLE_SQL.replace("INTERVAL 7 DAYS", f"INTERVAL {int(days)} DAYS")
    return "(" + cat.render(body, now=now_sql(cat, now)) + ")"


# ---------------------------------------------------------------- queries over the raw tables

def parse_search_hits(spark: SparkSession, base: str) -> DataFrame:
    """Typed hit rows of every usable stored search response."""
    return Catalog(spark, base).sql(f"SELECT {HIT_COLUMNS} FROM {{search_hits}}")


def search_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Stored responses set aside: not HTTP 200 or a body that does not parse."""
    return Catalog(spark, base).sql(
        "SELECT response_id, http_status, reason FROM {search_responses} WHERE reason IS NOT NULL")


def ingest_search_results(spark: SparkSession, base: str, now: dt.datetime | None = None) -> DataFrame:
    """Replay stored responses into the search table by keyed upsert, then expire at ``now``."""
    cat = Catalog(spark, base)
    return cat.sql(f"""
        SELECT {', '.join(SPECS['search_results'].columns[:-1])},
               NOT (last_seen_at < {now_sql(cat, now)} - INTERVAL 7 DAYS) AS is_active
        FROM {{search_upsert_full}}""")


def search_ingest_counts(spark: SparkSession, base: str, now: dt.datetime | None = None) -> DataFrame:
    """Counters of a search ingest: rows written, rows expired and responses set aside."""
    cat = Catalog(spark, base)
    return cat.sql(f"""
        SELECT (SELECT count(*) FROM {search_table_sql(cat, now)}) AS written,
               (SELECT count_if(NOT is_active) FROM {search_table_sql(cat, now)}) AS expired,
               (SELECT count_if(reason IS NOT NULL) FROM {{search_responses}}) AS quarantined""")


def expire_unseen_listings(spark: SparkSession, base: str, now: dt.datetime | None = None,
                           days: int = 7) -> DataFrame:
    """Search rows expired at ``now`` (last seen strictly more than ``days`` before), with
    whether they were still active before this expiry (they always were, in a replay)."""
    cat = Catalog(spark, base)
    return cat.sql(f"""
        SELECT global_id, last_seen_at, TRUE AS was_active FROM {{search_upsert}}
        WHERE last_seen_at < {now_sql(cat, now)} - make_dt_interval({int(days)})""")


PAGED_SQL = """
WITH usable AS (
  SELECT r.*, coalesce(m.max_pages, {default_pages}) AS cap
  FROM (SELECT w.* FROM (      -- of several usable responses for a page the last one counts
          SELECT max_by(struct(*), struct(fetched_at, response_id)) AS w FROM {search_responses}
          WHERE reason IS NULL AND coalesce(size(b.hits.hits), 0) > 0
          GROUP BY search_id, run_at, page)) r
  LEFT JOIN {saved_searches} m ON r.search_id = m.search_id
),
taken AS (
  SELECT * FROM (
    SELECT *, dense_rank() OVER (PARTITION BY search_id, run_at ORDER BY page) - 1 AS ordinal
    FROM usable WHERE page < cap)
  WHERE page = ordinal
)
SELECT t.search_id, t.run_at, CAST(t.page AS INT) AS page, CAST(e.pos AS INT) AS pos,
       CAST(e.h._source.id AS STRING) AS global_id
FROM taken t LATERAL VIEW posexplode(t.b.hits.hits) e AS pos, h
"""


def paged_search_hits(spark: SparkSession, base: str, default_pages: int = 2) -> DataFrame:
    """Hits of the pages a paged reader takes: from page 0 while pages are usable and below
    the search's page cap; the first absent, empty or failed page stops the run.  A page is
    taken when its number equals the count of usable page numbers below it; runs hold at most
    the page cap of pages, so the window per run is small."""
    return Catalog(spark, base).sql(PAGED_SQL, default_pages=int(default_pages))


def search_hit_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Per listing: hits, distinct runs, distinct searches, first and last time seen."""
    return Catalog(spark, base).sql("""
        SELECT CAST(listing_id AS STRING) AS global_id, count(*) AS hits,
               count(DISTINCT search_id, run_at) AS runs, count(DISTINCT search_id) AS searches,
               min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
        FROM {search_hits} WHERE listing_id IS NOT NULL GROUP BY listing_id""")


def active_supply_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per day and city: distinct listings seen in search and how many were seen for the
    first time ever that day."""
    return Catalog(spark, base).sql("""
        WITH daily AS (
          SELECT DISTINCT to_date(fetched_at) AS day, upper(trim(city)) AS city, listing_id
          FROM {search_hits} WHERE listing_id IS NOT NULL),
        first AS (
          SELECT listing_id, min(to_date(fetched_at)) AS first_day
          FROM {search_hits} WHERE listing_id IS NOT NULL GROUP BY listing_id)
        SELECT d.day, d.city, count(*) AS seen, count_if(d.day = f.first_day) AS new
        FROM daily d JOIN first f ON d.listing_id = f.listing_id
        GROUP BY d.day, d.city""")


def listing_visibility_spells(spark: SparkSession, base: str, gap_days: int = 7) -> DataFrame:
    """Spells in which a listing kept appearing in search; unseen for more than ``gap_days``
    starts a new spell."""
    hits = Catalog(spark, base).sql(
        "SELECT CAST(listing_id AS STRING) AS global_id, fetched_at, 1 AS one FROM {search_hits} "
        "WHERE listing_id IS NOT NULL")
    return gap_sessions(hits, ["global_id"], "fetched_at", gap_days * 86400, {"hits": "one"},
                        session_col="spell", start_col="started_at", end_col="ended_at")


def approx_distinct_listings_per_search(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct listings per saved search and week (HyperLogLog++, ``rsd`` error)."""
    return Catalog(spark, base).sql(f"""
        SELECT search_id, date_trunc('week', fetched_at) AS week,
               approx_count_distinct(listing_id, {float(rsd)}) AS est_listings
        FROM {{search_hits}} WHERE listing_id IS NOT NULL
        GROUP BY search_id, date_trunc('week', fetched_at)""")


def heavy_hitter_listings(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Listings that make up at least ``share`` of all search hits (hits without a listing id
    count towards the total).

    Counts are combined map-side per listing, so a listing with a third of all hits costs one
    partial row per partition; the counts are exact, which meets any error bound.
    """
    return Catalog(spark, base).sql(f"""
        WITH counts AS (
          SELECT CAST(listing_id AS STRING) AS global_id, count(*) AS est_hits
          FROM {{search_hits}} GROUP BY listing_id)
        SELECT global_id, est_hits FROM counts
        WHERE global_id IS NOT NULL
          AND est_hits >= {float(share)} * (SELECT sum(est_hits) FROM counts)""")


def stream_search_sessions_batch(spark: SparkSession, base: str, gap_hours: int = 2) -> DataFrame:
    """Sessions of search activity per saved search over all stored responses: responses
    closer than ``gap_hours`` to the previous one belong to one session.  Stored copies of a
    response share its response_id, so responses are counted once per id without reading
    their bodies."""
    rows = Catalog(spark, base).sql(
        "SELECT search_id, fetched_at, 1 AS one, CAST(http_status <> 200 AS INT) AS bad "
        "FROM (SELECT response_id, any_value(search_id) AS search_id, "
        "any_value(fetched_at) AS fetched_at, any_value(http_status) AS http_status "
        "FROM {search_pages} GROUP BY response_id)")
    return gap_sessions(rows, ["search_id"], "fetched_at", gap_hours * 3600,
                        {"responses": "one", "failed": "bad"})


def saved_search_news(spark: SparkSession, base: str) -> DataFrame:
    """What each run of a saved search brought that its earlier runs had not: new listings, and those
    whose price differs from the last one seen.  A listing that comes back is not new."""
    return Catalog(spark, base).sql(f"""
        SELECT search_id, run_at, global_id,
               CASE WHEN nth = 1 THEN 'new' WHEN price < previous_price THEN 'cheaper' ELSE 'dearer' END AS kind,
               previous_price, price
        FROM (SELECT *, row_number() OVER earlier AS nth,
                     last_value(price) IGNORE NULLS OVER (PARTITION BY search_id, global_id ORDER BY run_at
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_price
              FROM (SELECT search_id, run_at, global_id, max_by(price, struct(fetched_at, response_id, pos)) AS price
                    FROM {KEYED_HITS} GROUP BY search_id, run_at, global_id)
              WINDOW earlier AS (PARTITION BY search_id, global_id ORDER BY run_at))
        WHERE nth = 1 OR price <> previous_price""")
