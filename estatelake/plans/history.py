"""Price history: the keyed history table, latest asking and sold events, calendar timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators.ranking import number_within_key, with_previous
from estatelake.sources.catalog import Catalog, derived

HISTORY_KEY = ["global_id", "date", "source", "status"]
HISTORY_COLUMNS = "global_id, price, human_price, date, timestamp, source, status, ingested_at"

# Source and status of asking-price events published by the listing site.
PORTAL_SOURCE = "Portal"
ASKING_STATUS = "asking_price"
SOLD_STATUS = "sold"
VALUATION_STATUS = "woz"

# Dutch month abbreviations used in price-history dates ('1 jan, 2026'), January first.
DUTCH_MONTHS = ["jan", "feb", "mrt", "apr", "mei", "jun", "jul", "aug", "sep", "okt", "nov", "dec"]

# Upsert of price events on the four-part key compared exactly: the event of the latest fetch
# wins (then the greater fetch id, then the greater price, NULL last; remaining ties go to the
# greater display price and timestamp text so reruns pick the same row); a row with a NULL key
# part never matches and is kept once per input row.
HISTORY_UPSERT_SQL = """
SELECT global_id, w.price, w.human_price, date, w.timestamp, source, status, w.fetched_at AS ingested_at FROM (
  SELECT global_id, date, source, status, max(struct(fetched_at, fetch_id, price, human_price, timestamp)) AS w
  FROM {source}
  WHERE global_id IS NOT NULL AND date IS NOT NULL AND source IS NOT NULL AND status IS NOT NULL
  GROUP BY global_id, date, source, status)
UNION ALL
SELECT global_id, price, human_price, date, timestamp, source, status, fetched_at AS ingested_at
FROM {source}
WHERE global_id IS NULL OR date IS NULL OR source IS NULL OR status IS NULL
"""


def history_upsert_sql(source: str) -> str:
    return HISTORY_UPSERT_SQL.format(source=source)


def event_date_sql(date: str = "date", timestamp: str = "timestamp") -> str:
    """Calendar date of a price event: the date text read as 'd mmm, yyyy' with Dutch month
    abbreviations (case and surrounding white space ignored), else the first ten characters
    of the timestamp text as yyyy-mm-dd, else NULL."""
    months = ", ".join(f"'{m}', {i + 1}" for i, m in enumerate(DUTCH_MONTHS))
    text = f"lower(regexp_replace({date}, '^\\\\s+|\\\\s+$', ''))"
    pattern = "'^([0-9]{1,2}) ([a-z]{3}), ([0-9]{4})$'"
    month = f"try_element_at(map({months}), regexp_extract({text}, {pattern}, 2))"
    iso = (f"concat_ws('-', regexp_extract({text}, {pattern}, 3), CAST({month} AS STRING), "
           f"regexp_extract({text}, {pattern}, 1))")
    from_text = f"CASE WHEN {text} RLIKE {pattern} AND {month} IS NOT NULL THEN try_to_date({iso}, 'yyyy-M-d') END"
    return f"coalesce({from_text}, try_to_date(substring({timestamp}, 1, 10), 'yyyy-MM-dd'))"


@derived("history_table")
def _history(cat: Catalog) -> str:
    return history_upsert_sql(cat.view("price_events"))


# The latest event of a kind per listing: date text descending as binary text with NULL
# first, then price descending with NULL last, then ingested_at descending.
LATEST_EVENT_SQL = """
SELECT global_id, w.price AS {price_col}, w.date AS {date_col} FROM (
  SELECT global_id, max_by(named_struct('price', price, 'date', date),
                           struct(date IS NULL, date, price, ingested_at)) AS w
  FROM {history} WHERE {where} GROUP BY global_id)
"""


def latest_asking_sql(cat: Catalog, history: str | None = None) -> str:
    return "(" + LATEST_EVENT_SQL.format(
        price_col="latest_asking_price", date_col="latest_asking_date",
        history=history or cat.view("history_table"),
        where=f"source = '{PORTAL_SOURCE}' AND status = '{ASKING_STATUS}'") + ")"


def latest_sold_sql(cat: Catalog, history: str | None = None) -> str:
    return "(" + LATEST_EVENT_SQL.format(
        price_col="sold_price", date_col="sold_date", history=history or cat.view("history_table"),
        where=f"status = '{SOLD_STATUS}'") + ")"


def timeline(cat: Catalog) -> DataFrame:
    """History rows with their calendar date and 1-based position in calendar order."""
    dated = cat.sql(f"SELECT {HISTORY_COLUMNS}, {event_date_sql()} AS event_date FROM {{history_table}}")
    order = ["event_date IS NULL", "event_date", "status IS NULL", "status", "source IS NULL", "source",
             "price IS NULL", "price", "date", "timestamp", "human_price", "ingested_at"]
    numbered = number_within_key(dated, ["global_id"], order, "seq")
    name = cat.register("timeline", numbered.select("global_id", "event_date", "source", "status", "price", "seq"))
    return cat.spark.table(name)


# ---------------------------------------------------------------- queries over the raw tables

def ingest_price_history(spark: SparkSession, base: str) -> DataFrame:
    """The price history table: one row per four-part key, latest fetch winning."""
    return Catalog(spark, base).sql("SELECT * FROM {history_table}")


def history_ingest_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the history table written per fetch (the fetch whose event won each key)."""
    return Catalog(spark, base).sql("""
        SELECT ingested_at AS fetched_at, count(*) AS rows_written
        FROM {history_table} GROUP BY ingested_at""")


def latest_asking_price(spark: SparkSession, base: str) -> DataFrame:
    """Per listing, the latest asking price in the project's date-text order."""
    cat = Catalog(spark, base)
    return cat.sql(f"SELECT * FROM {latest_asking_sql(cat)}")


def latest_sold_price(spark: SparkSession, base: str) -> DataFrame:
    """Per listing, the latest sold event from any source; a sold event without a price does
    not count as sold."""
    cat = Catalog(spark, base)
    return cat.sql(f"SELECT *, sold_price IS NOT NULL AS is_sold FROM {latest_sold_sql(cat)}")


def price_history_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Each listing's price history in true calendar order."""
    return timeline(Catalog(spark, base))


def asking_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every change of asking price per listing in calendar order, with the change and its
    percentage (NULL after a price of 0)."""
    cat = Catalog(spark, base)
    tl = timeline(cat)
    rows = tl.where(f"source = '{PORTAL_SOURCE}' AND status = '{ASKING_STATUS}' "
                    "AND event_date IS NOT NULL AND price IS NOT NULL")
    paired = with_previous(rows, ["global_id"], ["event_date", "-price", "seq"], ["price"])
    return paired.selectExpr(
        "global_id", "event_date", "prev_price AS previous_price", "price",
        "price - prev_price AS change", "try_divide(100.0D * (price - prev_price), prev_price) AS change_pct"
    ).where("prev_price IS NOT NULL AND price <> prev_price")


def duplicate_price_event_keys(spark: SparkSession, base: str) -> DataFrame:
    """Four-part keys repeated within one fetch of the raw events, with copy counts."""
    return Catalog(spark, base).sql("""
        SELECT fetch_id, global_id, date, source, status, count(*) AS copies,
               count(DISTINCT price) AS distinct_prices
        FROM {price_events} GROUP BY fetch_id, global_id, date, source, status
        HAVING count(*) > 1""")


# Reference statements of the results above in DuckDB SQL over the raw tables (views named as
# the tables); the tests compare each query with its statement.
PRICE_HISTORY_DUCKDB = """
SELECT global_id, price, human_price, date, timestamp, source, status, fetched_at AS ingested_at
FROM (SELECT DISTINCT * FROM price_events
      WHERE global_id IS NOT NULL AND date IS NOT NULL AND source IS NOT NULL AND status IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY global_id, date, source, status
                           ORDER BY fetched_at DESC, fetch_id DESC, price DESC NULLS LAST,
                                    human_price DESC NULLS LAST, timestamp DESC NULLS LAST) = 1
UNION ALL
SELECT global_id, price, human_price, date, timestamp, source, status, fetched_at
FROM price_events WHERE global_id IS NULL OR date IS NULL OR source IS NULL OR status IS NULL
"""

LATEST_ASKING_DUCKDB = f"""
WITH history AS ({PRICE_HISTORY_DUCKDB})
SELECT global_id, price AS latest_asking_price, date AS latest_asking_date
FROM history WHERE source = 'Portal' AND status = 'asking_price' AND global_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY global_id
                           ORDER BY date DESC NULLS FIRST, price DESC NULLS LAST, ingested_at DESC) = 1
"""

LATEST_SOLD_DUCKDB = f"""
WITH history AS ({PRICE_HISTORY_DUCKDB})
SELECT global_id, price AS sold_price, date AS sold_date, price IS NOT NULL AS is_sold
FROM history WHERE status = 'sold' AND global_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY global_id
                           ORDER BY date DESC NULLS FIRST, price DESC NULLS LAST, ingested_at DESC) = 1
"""

DUPLICATE_EVENT_KEYS_DUCKDB = """
SELECT fetch_id, global_id, date, source, status, count(*) AS copies, count(DISTINCT price) AS distinct_prices
FROM price_events GROUP BY fetch_id, global_id, date, source, status HAVING count(*) > 1
"""
