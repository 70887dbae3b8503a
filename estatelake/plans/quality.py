"""Data quality: freshness, the declared check suite, domain and schema contracts, check logs.

Row checks are written so that each check is one aggregation over its table; the suite is a
union of those aggregates, so a table is scanned once per check kind, never row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from estatelake.operators.stats import materialize
from estatelake.sources.catalog import Catalog, ts_literal
from estatelake.sources.tables import RAW_SCHEMAS

# Freshness limits in hours per raw source: (warn above, error above).
FRESHNESS_LIMITS = {"search": (12, 25), "details": (25, 49), "history": (25, 49)}

# Accepted values of the declared domains.
LISTING_STATUSES = ["available", "sold", "withdrawn", "under_negotiation"]
PRICE_SOURCES = ["Portal", "WOZ"]
PRICE_STATUSES = ["asking_price", "sold", "woz", "withdrawn"]
ENERGY_LABELS = ["A5", "A4", "A3", "A2", "A1", "A", "B", "C", "D", "E", "F", "G"]

LOAD_TIMES_SQL = """
SELECT 'search' AS source, (SELECT max(fetched_at) FROM {search_responses} WHERE reason IS NULL) AS max_loaded_at
UNION ALL
SELECT 'details', (SELECT max(fetched_at) FROM {listing_records} WHERE error IS NULL AND global_id IS NOT NULL)
UNION ALL
SELECT 'history', (SELECT max(fetched_at) FROM {price_events})
"""


def _values(items: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in items)


# The freshness report in DuckDB SQL over the raw tables, for tests (now = newest load overall).
FRESHNESS_DUCKDB = """
WITH loads AS (
  SELECT 'search' AS source,
         (SELECT max(fetched_at) FROM search_pages
          WHERE http_status = 200 AND json_valid(body)) AS max_loaded_at
  UNION ALL
  SELECT 'details', (SELECT max(fetched_at) FROM listing_records
                     WHERE error IS NULL AND global_id IS NOT NULL)
  UNION ALL
  SELECT 'history', (SELECT max(fetched_at) FROM price_events)),
limits(source, warn_h, error_h) AS (VALUES ('search', 12, 25), ('details', 25, 49), ('history', 25, 49)),
now AS (
  SELECT greatest((SELECT max(fetched_at) FROM search_pages),
                  (SELECT max(fetched_at) FROM listing_records),
                  (SELECT max(fetched_at) FROM price_events)) AS t),
aged AS (
  SELECT l.source, l.max_loaded_at,
         (epoch_us((SELECT t FROM now)) - epoch_us(l.max_loaded_at)) / 3600000000.0 AS age_hours,
         m.warn_h, m.error_h
  FROM loads l JOIN limits m ON l.source = m.source)
SELECT source, max_loaded_at, CAST(age_hours AS DOUBLE) AS age_hours,
       CASE WHEN max_loaded_at IS NULL OR age_hours > error_h THEN 'error'
            WHEN age_hours > warn_h THEN 'warn' ELSE 'pass' END AS status
FROM aged
"""


def check_source_freshness(spark: SparkSession, base: str, now: dt.datetime | None = None) -> DataFrame:
    """Per raw source: newest load time, its age in hours at ``now`` and pass, warn or error."""
    cat = Catalog(spark, base)
    at = ts_literal(now) if now is not None else cat.render("""greatest(
        (SELECT max(fetched_at) FROM {search_pages}), (SELECT max(fetched_at) FROM {listing_records}),
        (SELECT max(fetched_at) FROM {price_events}))""")
    limits = " UNION ALL ".join(f"SELECT '{s}' AS source, {w} AS warn_h, {e} AS error_h"
                                for s, (w, e) in FRESHNESS_LIMITS.items())
    return cat.sql(f"""
        WITH loads AS ({cat.render(LOAD_TIMES_SQL)}), limits AS ({limits}),
        aged AS (
          SELECT l.source, l.max_loaded_at,
                 (unix_micros({at}) - unix_micros(l.max_loaded_at)) / 3600000000.0D AS age_hours,
                 m.warn_h, m.error_h
          FROM loads l JOIN limits m ON l.source = m.source)
        SELECT source, max_loaded_at, CAST(age_hours AS DOUBLE) AS age_hours,
               CASE WHEN max_loaded_at IS NULL OR age_hours > error_h THEN 'error'
                    WHEN age_hours > warn_h THEN 'warn' ELSE 'pass' END AS status
        FROM aged""")


# What the checks read of each table.
CHECKED_COLUMNS = {
    "search_table": ["global_id", "title", "city"],
    "detail_table": ["global_id", "title", "city", "status", "energy_label", "price", "living_area"],
    "history_table": ["global_id", "date", "source", "status"],
    "listings_mart": ["global_id", "title", "city", "status", "energy_label", "current_price", "living_area"],
}


def _written(cat: Catalog, table: str, columns: list[str]) -> str:
    """A view of the checked columns, written once so that no check derives the table again."""
    name = cat.name(f"checked_{table}")
    materialize(cat.table(table).select(columns), f"checked-{table}").createOrReplaceTempView(name)
    return name


def _suite(cat: Catalog) -> list[tuple[str, str, str]]:
    """(check_name, table_name, SQL counting the offending rows) of the declared suite."""
    search, details, history, mart = (_written(cat, table, columns) for table, columns in CHECKED_COLUMNS.items())
    tables = {"search_results": search, "listing_details": details, "price_history": history,
              "listings_mart": mart}
    checks: list[tuple[str, str, str]] = []

    def not_null(table: str, col: str) -> None:
        checks.append((f"not_null_{col}", table, f"SELECT count_if({col} IS NULL) FROM {tables[table]}"))

    for table in tables:
        not_null(table, "global_id")
    for col in ("status",):
        not_null("listing_details", col)
    not_null("listing_details", "title")
    not_null("listing_details", "city")
    for col in ("date", "source", "status"):
        not_null("price_history", col)
    not_null("search_results", "title")
    not_null("search_results", "city")
    not_null("listings_mart", "title")
    not_null("listings_mart", "city")
    not_null("listings_mart", "status")

    def unique(table: str, cols: str, name: str) -> None:
        checks.append((name, table, f"""SELECT count(*) FROM (
            SELECT {cols} FROM {tables[table]} WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols.split(', '))}
            GROUP BY {cols} HAVING count(*) > 1)"""))

    unique("search_results", "global_id", "unique_global_id")
    unique("listings_mart", "global_id", "unique_global_id")
    checks.append(("unique_global_id", "staged_listings", f"""SELECT count(*) FROM (
        SELECT global_id FROM {details} WHERE global_id IS NOT NULL GROUP BY global_id HAVING count(*) > 1)"""))
    checks.append(("unique_global_id_date_source_status", "price_history", f"""SELECT count(*) FROM (
        SELECT global_id FROM {history} GROUP BY global_id, date, source, status HAVING count(*) > 1)"""))

    def accepted(table: str, col: str, values: list[str]) -> None:
        checks.append((f"accepted_values_{col}", table,
                       f"SELECT count_if({col} IS NOT NULL AND {col} NOT IN ({_values(values)})) FROM {tables[table]}"))

    accepted("listing_details", "status", LISTING_STATUSES)
    accepted("listings_mart", "status", LISTING_STATUSES)
    accepted("price_history", "source", PRICE_SOURCES)
    accepted("price_history", "status", PRICE_STATUSES)
    accepted("listing_details", "energy_label", ENERGY_LABELS)
    accepted("listings_mart", "energy_label", ENERGY_LABELS)

    checks.append(("relationships_global_id_listing_details", "price_history", f"""
        SELECT count(*) FROM {history} h LEFT ANTI JOIN {details} d ON h.global_id = d.global_id
        WHERE h.global_id IS NOT NULL"""))
    checks.append(("relationships_global_id_search_results", "listing_details", f"""
        SELECT count(*) FROM {details} d LEFT ANTI JOIN {search} s ON d.global_id = s.global_id
        WHERE d.global_id IS NOT NULL"""))
    for table in ("listing_details", "listings_mart"):
        price = "price" if table == "listing_details" else "current_price"
        checks.append((f"expression_{price}_non_negative", table,
                       f"SELECT count_if({price} IS NOT NULL AND NOT ({price} >= 0)) FROM {tables[table]}"))
        checks.append(("expression_living_area_positive", table,
                       f"SELECT count_if(living_area IS NOT NULL AND NOT (living_area > 0)) FROM {tables[table]}"))
    return checks


def run_quality_checks(spark: SparkSession, base: str) -> DataFrame:
    """Every declared check over the search, detail, history and mart tables: failing rows
    (for uniqueness, repeated values) and pass or fail."""
    cat = Catalog(spark, base)
    parts = [f"SELECT '{name}' AS check_name, '{table}' AS table_name, CAST(({sql}) AS BIGINT) AS failures"
             for name, table, sql in _suite(cat)]
    return spark.sql("SELECT check_name, table_name, failures, "
                     "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ("
                     + " UNION ALL ".join(parts) + ")")


def orphan_price_events(spark: SparkSession, base: str) -> DataFrame:
    """Listings with price events but no successful detail fetch."""
    return Catalog(spark, base).sql("""
        SELECT e.global_id, count(*) AS events, min(e.fetched_at) AS first_fetched_at
        FROM {price_events} e
        LEFT ANTI JOIN (SELECT DISTINCT global_id FROM {listing_records}
                        WHERE error IS NULL AND global_id IS NOT NULL) d ON e.global_id = d.global_id
        GROUP BY e.global_id""")


# The same counts in DuckDB SQL over the raw tables, for tests.
DOMAIN_VALUES_DUCKDB = """
WITH v AS (
  SELECT 'price_events.source' AS column_name, source AS value FROM price_events
  WHERE source NOT IN ('Portal', 'WOZ')
  UNION ALL
  SELECT 'price_events.status', status FROM price_events
  WHERE status NOT IN ('asking_price', 'sold', 'woz', 'withdrawn')
  UNION ALL
  SELECT 'listing_records.property_details.status', property_details.status FROM listing_records
  WHERE property_details.status NOT IN ('available', 'sold', 'withdrawn', 'under_negotiation')
  UNION ALL
  SELECT 'listing_records.property_details.energy_label', property_details.energy_label
  FROM listing_records
  WHERE property_details.energy_label NOT IN ('A5', 'A4', 'A3', 'A2', 'A1', 'A', 'B', 'C', 'D',
                                              'E', 'F', 'G'))
SELECT column_name, value, count(*) AS rows FROM v GROUP BY column_name, value
"""


def unaccepted_domain_values(spark: SparkSession, base: str) -> DataFrame:
    """Values outside each declared domain of the raw sources, with occurrence counts."""
    return Catalog(spark, base).sql(f"""
        SELECT column_name, value, count(*) AS rows FROM (
          SELECT 'price_events.source' AS column_name, source AS value FROM {{price_events}}
          WHERE source IS NOT NULL AND source NOT IN ({_values(PRICE_SOURCES)})
          UNION ALL
          SELECT 'price_events.status', status FROM {{price_events}}
          WHERE status IS NOT NULL AND status NOT IN ({_values(PRICE_STATUSES)})
          UNION ALL
          SELECT 'listing_records.property_details.status', property_details.status FROM {{listing_records}}
          WHERE property_details.status IS NOT NULL AND property_details.status NOT IN ({_values(LISTING_STATUSES)})
          UNION ALL
          SELECT 'listing_records.property_details.energy_label', property_details.energy_label
          FROM {{listing_records}}
          WHERE property_details.energy_label IS NOT NULL
            AND property_details.energy_label NOT IN ({_values(ENERGY_LABELS)}))
        GROUP BY column_name, value""")


def _paths(schema: T.StructType, prefix: str = "") -> dict[str, str]:
    """Paths of the fields that are no structs, with their type names."""
    out: dict[str, str] = {}
    for f in schema.fields:
        path = prefix + f.name
        if isinstance(f.dataType, T.StructType):
            out.update(_paths(f.dataType, path + "."))
        else:
            out[path] = f.dataType.simpleString()
    return out


CONTRACT_TABLES = ["search_pages", "listing_records", "price_events", "ratings", "comparisons", "model_runs"]


def schema_contract_diff(spark: SparkSession, base: str) -> DataFrame:
    """Differences between each raw file's own schema and its declared contract."""
    rows = []
    for name in CONTRACT_TABLES:
        actual = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet").schema
        expected = T._parse_datatype_string(RAW_SCHEMAS[name])
        exp, act = _paths(expected), _paths(actual)
        for path, t in exp.items():
            if path not in act:
                rows.append((name, path, "missing", t, None))
            elif act[path] != t:
                rows.append((name, path, "type", t, act[path]))
        for path, t in act.items():
            if path not in exp:
                rows.append((name, path, "extra", None, t))
    schema = "table_name string, column_path string, kind string, expected_type string, actual_type string"
    return spark.createDataFrame(rows, schema)


def _log_now(cat: Catalog, now: dt.datetime | None) -> str:
    return ts_literal(now) if now is not None else cat.render("(SELECT max(created_at) FROM {check_results})")


# The newest copy of each check definition: generated_at descending with NULL first, then
# invocation_id descending.
LATEST_ARTIFACT_SQL = """
SELECT w.* FROM (
  SELECT max_by(named_struct('unique_id', unique_id, 'name', name, 'check_type', check_type,
                             'table_name', table_name, 'column_name', column_name,
                             'severity', severity, 'generated_at', generated_at,
                             'invocation_id', invocation_id),
                struct(generated_at IS NULL, generated_at, invocation_id)) AS w
  FROM {check_artifacts} GROUP BY unique_id)
"""


# The kept rows in DuckDB SQL over the raw tables, for tests (now = newest result, 7 days).
PRUNE_LOGS_DUCKDB = """
SELECT 'check_results' AS table_name, CAST(result_id AS VARCHAR) AS row_key, created_at AS kept_time
FROM check_results
WHERE created_at IS NULL OR created_at >= (SELECT max(created_at) FROM check_results) - INTERVAL 7 DAY
UNION ALL
SELECT 'check_artifacts', unique_id, generated_at FROM (
  SELECT unique_id, generated_at,
         row_number() OVER (PARTITION BY unique_id
                            ORDER BY generated_at DESC NULLS FIRST, invocation_id DESC NULLS LAST) AS r
  FROM check_artifacts)
WHERE r = 1
"""


def kept_logs(spark: SparkSession, base: str, now: dt.datetime | None = None,
              days: int = 7) -> tuple[DataFrame, DataFrame]:
    """What log maintenance keeps: check results of the last ``days`` (or without a time) and the
    newest copy of each check definition."""
    cat = Catalog(spark, base)
    results = cat.sql(f"""
        SELECT * FROM {{check_results}}
        WHERE created_at IS NULL OR created_at >= {_log_now(cat, now)} - make_dt_interval({int(days)})""")
    return results, cat.sql(LATEST_ARTIFACT_SQL)


def quality_log_deletions(spark: SparkSession, base: str, now: dt.datetime | None = None,
                          days: int = 7) -> DataFrame:
    """Rows log maintenance deletes, per table."""
    cat = Catalog(spark, base)
    return cat.sql(f"""
        SELECT 'check_results' AS table_name,
               count_if(created_at < {_log_now(cat, now)} - make_dt_interval({int(days)})) AS deleted
        FROM {{check_results}}
        UNION ALL
        SELECT 'check_artifacts', count(*) - count(DISTINCT unique_id) FROM {{check_artifacts}}""")


def quality_report(spark: SparkSession, base: str, now: dt.datetime | None = None, days: int = 7,
                   executions: int = 10) -> DataFrame:
    """Per check: its newest results within ``days`` (at most ``executions``), latest status,
    failure rate and total failing rows, named from its newest definition."""
    cat = Catalog(spark, base)
    return cat.sql(f"""
        WITH recent AS (
          SELECT * FROM {{check_results}}
          WHERE created_at IS NOT NULL AND created_at >= {_log_now(cat, now)} - make_dt_interval({int(days)})),
        ranked AS (
          SELECT *, row_number() OVER (PARTITION BY check_id ORDER BY created_at DESC, result_id DESC) AS r
          FROM recent),
        taken AS (SELECT * FROM ranked WHERE r <= {int(executions)}),
        defs AS ({cat.render(LATEST_ARTIFACT_SQL)})
        SELECT t.check_id, d.name, d.severity, CAST(count(*) AS INT) AS runs,
               CAST(count_if(t.status IN ('fail', 'warn', 'error')) AS INT) AS failed,
               count_if(t.status IN ('fail', 'warn', 'error')) / count(*) AS failure_rate,
               max_by(t.status, struct(t.created_at, t.result_id)) AS latest_status,
               max(t.created_at) AS latest_at,
               CAST(sum(coalesce(t.failures, 0)) AS BIGINT) AS total_failures
        FROM taken t LEFT JOIN defs d ON t.check_id = d.unique_id
        GROUP BY t.check_id, d.name, d.severity""")


def check_failure_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per day and table: results by status and the failing rows reported."""
    return Catalog(spark, base).sql("""
        SELECT to_date(created_at) AS day, table_name, count(*) AS results,
               count_if(status = 'pass') AS passed, count_if(status = 'warn') AS warned,
               count_if(status = 'fail') AS failed, count_if(status = 'error') AS errored,
               CAST(sum(failures) AS BIGINT) AS failing_rows
        FROM {check_results} WHERE created_at IS NOT NULL
        GROUP BY to_date(created_at), table_name""")


def flaky_checks(spark: SparkSession, base: str) -> DataFrame:
    """Checks whose outcome flips between passing and not passing at least twice."""
    return Catalog(spark, base).sql("""
        WITH ordered AS (
          SELECT check_id, status = 'pass' AS ok,
                 lag(status = 'pass') OVER (PARTITION BY check_id ORDER BY created_at, result_id) AS prev_ok
          FROM {check_results} WHERE created_at IS NOT NULL)
        SELECT check_id, count(*) AS results, count_if(prev_ok IS NOT NULL AND ok <> prev_ok) AS flips,
               count_if(prev_ok IS NOT NULL AND ok <> prev_ok) / (count(*) - 1) AS flip_rate
        FROM ordered GROUP BY check_id
        HAVING count_if(prev_ok IS NOT NULL AND ok <> prev_ok) >= 2""")


# Reference statements of the results above in DuckDB SQL over the raw tables (views named as
# the tables); the tests compare each query with its statement.
ORPHAN_EVENTS_DUCKDB = """
SELECT e.global_id, count(*) AS events, min(e.fetched_at) AS first_fetched_at
FROM price_events e
WHERE NOT EXISTS (SELECT 1 FROM listing_records r WHERE r.error IS NULL AND r.global_id = e.global_id)
GROUP BY e.global_id
"""

FAILURE_TREND_DUCKDB = """
SELECT CAST(created_at AS DATE) AS day, table_name, count(*) AS results,
       count(*) FILTER (WHERE status = 'pass') AS passed, count(*) FILTER (WHERE status = 'warn') AS warned,
       count(*) FILTER (WHERE status = 'fail') AS failed, count(*) FILTER (WHERE status = 'error') AS errored,
       CAST(sum(failures) AS BIGINT) AS failing_rows
FROM check_results WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

FLAKY_CHECKS_DUCKDB = """
WITH outcomes AS (
  SELECT check_id, status = 'pass' AS ok,
         lag(status = 'pass') OVER (PARTITION BY check_id ORDER BY created_at, result_id) AS prev_ok
  FROM check_results WHERE created_at IS NOT NULL),
counted AS (
  SELECT check_id, count(*) AS results, count(*) FILTER (WHERE ok <> prev_ok) AS flips
  FROM outcomes GROUP BY check_id)
SELECT check_id, results, flips, flips / (results - 1) AS flip_rate FROM counted WHERE flips >= 2
"""
