"""Detail fetches: flattening nested records, the keyed detail table and change analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators.ranking import with_previous
from estatelake.plans.search import search_table_sql
from estatelake.sources.catalog import Catalog, derived

# Amenity flags, each read from the feature map under its own name.
FLAGS = ["has_garden", "has_balcony", "has_solar_panels", "has_heat_pump",
         "has_roof_terrace", "is_energy_efficient", "is_monument"]

FLAT_COLUMNS = [
    "global_id", "tiny_id", "title", "city", "postcode", "province", "neighbourhood",
    "municipality", "price", "price_formatted", "status", "offering_type", "object_type",
    "house_type", "construction_type", "construction_year", "energy_label", "living_area",
    "plot_area", "bedrooms", "rooms", "description", "publication_date", "latitude",
    "longitude", *FLAGS, "url", "photo_count", "views", "saves", "broker_id", "broker_name",
]

# The 39 flat fields of a nested detail record.
FLATTEN_SELECT = """
  global_id, tiny_id,
  address.title AS title, address.city AS city, address.postcode AS postcode,
  address.province AS province, address.neighbourhood AS neighbourhood,
  address.municipality AS municipality,
  price.amount AS price, price.formatted AS price_formatted,
  property_details.status AS status, offering_type,
  property_details.object_type AS object_type, property_details.house_type AS house_type,
  property_details.construction_type AS construction_type,
  property_details.construction_year AS construction_year,
  property_details.energy_label AS energy_label,
  areas.living AS living_area, areas.plot AS plot_area,
  rooms.bedrooms AS bedrooms, rooms.total AS rooms,
  description, publication_date,
  location.latitude AS latitude, location.longitude AS longitude,
  try_element_at(property_details.features, 'has_garden') AS has_garden,
  try_element_at(property_details.features, 'has_balcony') AS has_balcony,
  try_element_at(property_details.features, 'has_solar_panels') AS has_solar_panels,
  try_element_at(property_details.features, 'has_heat_pump') AS has_heat_pump,
  try_element_at(property_details.features, 'has_roof_terrace') AS has_roof_terrace,
  try_element_at(property_details.features, 'is_energy_efficient') AS is_energy_efficient,
  try_element_at(property_details.features, 'is_monument') AS is_monument,
  urls.full AS url,
  CASE WHEN media.photos IS NULL THEN 0 ELSE size(media.photos) END AS photo_count,
  insights.views AS views, insights.saves AS saves,
  CASE WHEN get(brokers, 0).id IS NULL OR get(brokers, 0).id = '' THEN ''
       ELSE get(brokers, 0).id END AS broker_id,
  get(brokers, 0).name AS broker_name
"""

# Every stored fetch once, flattened, with its request and outcome.  Rows that share a fetch_id
# are copies, so one value per column and fetch_id is the row; unlike a DISTINCT over whole
# rows, this lets each job read only the columns it uses (the scan prunes the rest).
FETCHES_SQL = f"""
SELECT fetch_id, {", ".join(f"any_value({c}) AS {c}" for c in ["requested_id", "fetched_at", "error", *FLAT_COLUMNS])}
FROM (SELECT fetch_id, requested_id, fetched_at, error, {FLATTEN_SELECT} FROM {{listing_records}})
GROUP BY fetch_id
"""

# Detail-table columns after the key and before the lifecycle columns.
DETAIL_FIELDS = [c for c in FLAT_COLUMNS if c not in ("broker_id", "broker_name")]

# Upsert of successful, requested fetches on (global_id, status): the last fetch wins; a fetch
# without a status is a row of its own.
DETAIL_UPSERT_SQL = """
WITH rows AS (
  SELECT {fields}, fetched_at, fetch_id
  FROM {source}
  WHERE error IS NULL AND global_id IS NOT NULL AND requested_id IS NOT NULL AND requested_id <> ''
)
SELECT w.* FROM (
  SELECT max_by(named_struct({row_struct}), struct(fetched_at, fetch_id)) AS w
  FROM rows WHERE status IS NOT NULL GROUP BY global_id, status)
UNION ALL
SELECT {fields}, fetched_at AS ingested_at, fetched_at AS last_fetched_at
FROM rows WHERE status IS NULL
"""


# What most jobs read of the detail table: all but the long text.
BRIEF_FIELDS = [c for c in DETAIL_FIELDS if c != "description"]


def detail_upsert_sql(source: str, fields: list[str] = BRIEF_FIELDS) -> str:
    """SQL of the detail table (without stale flags and raw record) from a FROM-source of
    flattened fetches."""
    return DETAIL_UPSERT_SQL.format(
        fields=", ".join(fields),
        row_struct=", ".join([f"'{c}', {c}" for c in fields]
                             + ["'ingested_at', fetched_at", "'last_fetched_at', fetched_at"]),
        source=source)


# The stored record of a detail row with all flat fields, made from the row after the upsert has chosen it.
RAW_JSON = ("to_json(named_struct(" + ", ".join(f"'{c}', {c}" for c in FLAT_COLUMNS)
            + "), map('ignoreNullFields', 'false')) AS raw_json")
DETAIL_COLUMNS = ", ".join([*DETAIL_FIELDS, RAW_JSON, "ingested_at", "last_fetched_at"])


@derived("detail_fetches")
def _fetches(cat: Catalog) -> str:
    return FETCHES_SQL


@derived("detail_upsert")
def _detail_upsert(cat: Catalog) -> str:
    return detail_upsert_sql(cat.view("detail_fetches"))


@derived("detail_upsert_full")
def _detail_upsert_full(cat: Catalog) -> str:
    return detail_upsert_sql(cat.view("detail_fetches"), FLAT_COLUMNS)


def detail_table_sql(cat: Catalog, now: dt.datetime | None = None, upsert: str = "detail_upsert") -> str:
    """A FROM-source for the detail table with stale flags cascaded from the search table at
    ``now``: a detail row is stale exactly when its listing is inactive in search."""
    return f"""(
      SELECT d.*, coalesce(s.inactive, FALSE) AS is_stale
      FROM {cat.view(upsert)} d
      LEFT JOIN (SELECT global_id, TRUE AS inactive FROM {search_table_sql(cat, now)}
                 WHERE NOT is_active) s
        ON d.global_id = s.global_id)"""


@derived("detail_table")
def _detail_table(cat: Catalog) -> str:
    return detail_table_sql(cat)[1:-1]


def successful_fetches_sql(cat: Catalog) -> str:
    return f"(SELECT * FROM {cat.view('detail_fetches')} WHERE error IS NULL AND global_id IS NOT NULL)"


def latest_fetch_sql(cat: Catalog) -> str:
    """Each listing's latest successful flat fetch (by fetched_at, then fetch_id)."""
    cols = ", ".join(["fetch_id", "fetched_at", *[c for c in FLAT_COLUMNS if c != "global_id"]])
    pairs = ", ".join(f"'{c}', {c}" for c in ["fetch_id", "fetched_at", *FLAT_COLUMNS[1:]])
    return f"""(
      SELECT global_id, w.* FROM (
        SELECT global_id, max_by(named_struct({pairs}), struct(fetched_at, fetch_id)) AS w
        FROM {successful_fetches_sql(cat)} GROUP BY global_id))"""


# ---------------------------------------------------------------- queries over the raw tables

# The flat rows in DuckDB SQL over the raw table, for tests.
FLATTEN_DUCKDB = """
SELECT fetch_id, global_id, tiny_id, address.title AS title, address.city AS city,
       address.postcode AS postcode, address.province AS province,
       address.neighbourhood AS neighbourhood, address.municipality AS municipality,
       price.amount AS price, price.formatted AS price_formatted,
       property_details.status AS status, offering_type,
       property_details.object_type AS object_type, property_details.house_type AS house_type,
       property_details.construction_type AS construction_type,
       property_details.construction_year AS construction_year,
       property_details.energy_label AS energy_label,
       areas.living AS living_area, areas.plot AS plot_area, rooms.bedrooms AS bedrooms,
       rooms.total AS rooms, description, publication_date,
       location.latitude AS latitude, location.longitude AS longitude,
       property_details.features['has_garden'] AS has_garden,
       property_details.features['has_balcony'] AS has_balcony,
       property_details.features['has_solar_panels'] AS has_solar_panels,
       property_details.features['has_heat_pump'] AS has_heat_pump,
       property_details.features['has_roof_terrace'] AS has_roof_terrace,
       property_details.features['is_energy_efficient'] AS is_energy_efficient,
       property_details.features['is_monument'] AS is_monument,
       urls."full" AS url, coalesce(len(media.photos), 0) AS photo_count,
       insights."views" AS "views", insights.saves AS saves,
       coalesce(nullif(brokers[1].id, ''), '') AS broker_id, brokers[1]."name" AS broker_name
FROM listing_records
WHERE error IS NULL AND global_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1
"""


def flatten_listing(spark: SparkSession, base: str) -> DataFrame:
    """One flat row per successful fetch: the 39 listing fields keyed by ``fetch_id``."""
    cat = Catalog(spark, base)
    return cat.sql(f"SELECT fetch_id, {', '.join(FLAT_COLUMNS)} FROM {successful_fetches_sql(cat)}")


def ingest_listing_details(spark: SparkSession, base: str, now: dt.datetime | None = None) -> DataFrame:
    """The detail table: one row per listing and status, flagged stale where the listing has
    expired from search at ``now``."""
    cat = Catalog(spark, base)
    return cat.sql(f"SELECT {DETAIL_COLUMNS}, is_stale FROM {detail_table_sql(cat, now, 'detail_upsert_full')}")


def detail_ingest_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counters of a detail ingest: attempts, errors, keyless fetches and rows written."""
    return Catalog(spark, base).sql("""
        SELECT count_if(requested_id IS NOT NULL AND requested_id <> '') AS attempts,
               count_if(requested_id IS NOT NULL AND requested_id <> ''
                        AND (error IS NOT NULL OR global_id IS NULL)) AS errors,
               count_if(requested_id IS NULL OR requested_id = '') AS skipped,
               (SELECT count(*) FROM {detail_upsert}) AS written
        FROM {detail_fetches}""")


# The same changes in DuckDB SQL over the raw table, for tests.
STATUS_TRANSITIONS_DUCKDB = """
WITH f AS (
  SELECT fetch_id, global_id, fetched_at, property_details.status AS status
  FROM listing_records
  WHERE error IS NULL AND global_id IS NOT NULL AND property_details.status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1),
p AS (
  SELECT *, lag(status) OVER (PARTITION BY global_id
                              ORDER BY fetched_at NULLS FIRST, fetch_id NULLS FIRST) AS prev
  FROM f)
SELECT global_id, prev AS from_status, status AS to_status, fetched_at AS changed_at
FROM p WHERE prev IS NOT NULL AND prev <> status
"""


def status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Every change of status between a listing's successive fetches."""
    cat = Catalog(spark, base)
    rows = cat.sql(f"SELECT global_id, fetch_id, fetched_at, status FROM {successful_fetches_sql(cat)} "
                   "WHERE status IS NOT NULL")
    paired = with_previous(rows, ["global_id"], ["fetched_at", "fetch_id"], ["status"])
    paired.createOrReplaceTempView(cat.name("status_pairs"))
    return spark.sql(f"""
        SELECT global_id, prev_status AS from_status, status AS to_status, fetched_at AS changed_at
        FROM {cat.name('status_pairs')}
        WHERE prev_status IS NOT NULL AND prev_status <> status""")


# Attributes whose changes between fetches form the change feed.
TRACKED_FIELDS = ["price", "status", "energy_label", "living_area", "bedrooms", "rooms",
                  "title", "house_type", "construction_year"]


def listing_field_changes(spark: SparkSession, base: str) -> DataFrame:
    """Change feed: per fetch after a listing's first, each tracked field that changed."""
    cat = Catalog(spark, base)
    casts = ", ".join(f"CAST({c} AS STRING) AS {c}" for c in TRACKED_FIELDS)
    flat = cat.sql(f"SELECT global_id, fetch_id, fetched_at, {casts} FROM {successful_fetches_sql(cat)}")
    paired = with_previous(flat, ["global_id"], ["fetched_at", "fetch_id"], ["fetch_id", *TRACKED_FIELDS])
    paired.createOrReplaceTempView(cat.name("field_pairs"))
    fields = ", ".join(f"named_struct('field', '{c}', 'old_value', prev_{c}, 'new_value', {c})"
                       for c in TRACKED_FIELDS)
    return spark.sql(f"""
        SELECT global_id, fetch_id, changed_at, field, old_value, new_value FROM (
          SELECT global_id, fetch_id, fetched_at AS changed_at, inline(array({fields}))
          FROM {cat.name('field_pairs')} WHERE prev_fetch_id IS NOT NULL)
        WHERE NOT (old_value <=> new_value)""")


def duplicate_address_listings(spark: SparkSession, base: str) -> DataFrame:
    """Groups of two or more listing ids sharing one normalised postcode and title."""
    cat = Catalog(spark, base)
    return cat.sql(f"""
        SELECT postcode_norm, title_norm, count(DISTINCT global_id) AS listings,
               array_sort(collect_set(global_id)) AS ids
        FROM (SELECT global_id, upper(regexp_replace(postcode, '\\\\s', '')) AS postcode_norm,
                     regexp_replace(lower(regexp_replace(title, '^\\\\s+|\\\\s+$', '')), '\\\\s+', ' ') AS title_norm
              FROM {latest_fetch_sql(cat)} WHERE postcode IS NOT NULL AND title IS NOT NULL)
        GROUP BY postcode_norm, title_norm
        HAVING count(DISTINCT global_id) >= 2""")


# The same counters in DuckDB SQL over the raw table, for tests: one row per fetch_id first.
RUN_SUMMARY_DUCKDB = """
WITH f AS (
  SELECT fetch_id, requested_id, fetched_at, error, global_id, property_details.status AS status
  FROM listing_records QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1),
g AS (
  SELECT *, coalesce(requested_id <> '', false) AS requested,
         error IS NOT NULL OR global_id IS NULL AS failed
  FROM f)
SELECT date_trunc('hour', fetched_at) AS hour,
       count(*) FILTER (WHERE requested) AS attempts,
       count(*) FILTER (WHERE NOT requested) AS skipped,
       count(*) FILTER (WHERE requested AND failed) AS errors,
       count(*) FILTER (WHERE requested AND NOT failed) AS processed,
       count(DISTINCT CASE WHEN requested AND NOT failed
                           THEN global_id || chr(0) || coalesce(status, chr(1)) END) AS written
FROM g GROUP BY date_trunc('hour', fetched_at)
"""


def ingest_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per hour of detail fetching: attempts, skipped, errors, processed and rows written."""
    return Catalog(spark, base).sql("""
        WITH f AS (
          SELECT date_trunc('hour', fetched_at) AS hour,
                 requested_id IS NOT NULL AND requested_id <> '' AS requested,
                 error IS NOT NULL OR global_id IS NULL AS failed, global_id, status
          FROM {detail_fetches})
        SELECT hour, count_if(requested) AS attempts, count_if(NOT requested) AS skipped,
               count_if(requested AND failed) AS errors,
               count_if(requested AND NOT failed) AS processed,
               count(DISTINCT CASE WHEN requested AND NOT failed
                                   THEN named_struct('g', global_id, 's', status) END) AS written
        FROM f GROUP BY hour""")
