"""Streaming jobs over the raw sources.

Each job reads a raw table as a file stream, applies every micro-batch to state tables kept as
versioned snapshots under the shared folder (``spark.checkpoint.dir``) and stops once all
available files are processed (``availableNow``), so the same job serves a continuous
deployment and a catch-up run.  The stream's own checkpoint makes a restart resume where it
stopped; the batch id stored with each snapshot makes a replayed batch a no-op.

State merges are associative (greatest by a total order, sums, minima and maxima), so the
final tables do not depend on how rows were cut into batches or in which order they arrived.  A
batch therefore adds only its own merged rows to the state; all of them are merged again once
every ``MERGE_EVERY`` batches.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators.ranking import pick_max
from estatelake.operators.stats import materialize, running_max_before
from estatelake.plans import alerts
from estatelake.plans.details import FLATTEN_SELECT, FLAT_COLUMNS, detail_upsert_sql
from estatelake.plans.history import history_upsert_sql
from estatelake.plans.mart import MART_SUMMARY, mart_sql
from estatelake.session import run_dir
from estatelake.sources.catalog import Catalog
from estatelake.sources.tables import RAW_SCHEMAS, SPECS, raw_path
from estatelake.sources.warehouse import Warehouse

PRICE_STATE = ("global_id string, price bigint, human_price string, date string, timestamp string, "
               "source string, status string, fetch_id bigint, fetched_at timestamp")
RESPONSES = "response_id bigint, search_id string, fetched_at timestamp, http_status int"
LEDGER = "global_id string, notified_at timestamp"

MERGE_EVERY = 50              # batches whose rows readers merge before they are written as one snapshot
CATCH_UP_BATCHES = 8          # batches in which a whole table is read, however many files it has


def stream_source(spark: SparkSession, base: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a file stream under its declared schema, in file order.

    Every batch reads the state that it renews, so by default batches grow with the number of files:
    a run over a whole table then takes time in proportion to its rows."""
    path = raw_path(base, table) + "*"
    if files_per_trigger is None:
        files = spark.read.schema(RAW_SCHEMAS[table]).parquet(path).inputFiles()
        files_per_trigger = max(1, math.ceil(len(files) / CATCH_UP_BATCHES))
    return spark.readStream.schema(RAW_SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def _read(wh: Warehouse, name: str, ddl: str | Callable[[], DataFrame]) -> DataFrame:
    """The present rows of a state table, or an empty frame of its schema."""
    if wh.exists(name):
        return wh.read(name)
    return ddl() if callable(ddl) else wh.spark.createDataFrame([], ddl)


def apply_once(wh: Warehouse, table: str, merge: Callable[[DataFrame, int], DataFrame],
               after: Callable[[int], None] | None = None, combine: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that writes ``merge(batch, id)`` as the next snapshot of
    ``table`` unless a snapshot of that batch id (or a later one) is already committed.

    With ``combine``, which merges any rows of the table, these rows are only added to it."""
    def run(batch: DataFrame, batch_id: int) -> None:
        last = wh.last_batch(table)
        if last is None or batch_id > last:
            # The batch is staged under the state folder and read back in the job's own
            # session, so it joins the state tables and views of that session.  Its rows are dealt
            # out first: a batch may be one large file, which one task has to read.
            staged = f"{wh.root}/_batches/{table}/{batch_id}"
            batch.hint("rebalance", *batch.columns).write.mode("overwrite").parquet(staged)
            rows = merge(wh.spark.read.parquet(staged), batch_id)
            added = combine is not None and len(wh.current(table)) < MERGE_EVERY
            if combine is not None and not added:
                rows = combine(wh.read(table).unionByName(rows))
            wh.write(table, rows, batch_id, added)
        if after is not None:
            after(batch_id)
    return run


def run_available(stream: DataFrame, fn, checkpoint: str) -> None:
    """Process every file available now, then stop."""
    query = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- price history

PRICE_MERGE_SQL = """
SELECT global_id, w.price, w.human_price, date, w.timestamp, source, status, w.fetch_id, w.fetched_at FROM (
  SELECT global_id, date, source, status, max(struct(fetched_at, fetch_id, price, human_price, timestamp)) AS w
  FROM {rows}
  WHERE global_id IS NOT NULL AND date IS NOT NULL AND source IS NOT NULL AND status IS NOT NULL
  GROUP BY global_id, date, source, status)
UNION ALL
SELECT * FROM {rows}
WHERE global_id IS NULL OR date IS NULL OR source IS NULL OR status IS NULL
"""


def merge_price_events(rows: DataFrame) -> DataFrame:
    """Winning event per four-part key (latest fetch, then greatest fetch id); rows with a NULL
    key part are kept once per input row."""
    rows.select(*(c.split(" ")[0] for c in PRICE_STATE.split(", "))).createOrReplaceTempView("price_merge_rows")
    return rows.sparkSession.sql(PRICE_MERGE_SQL.format(rows="price_merge_rows"))


def history_from_state(state: DataFrame) -> DataFrame:
    """The price history table from the rows of the state."""
    state.createOrReplaceTempView("price_state_rows")
    return state.sparkSession.sql(history_upsert_sql("price_state_rows"))


def price_history_stream(spark: SparkSession, base: str, state_dir: str,
                         after: Callable[[int], None] | None = None) -> Warehouse:
    """Upsert arriving price events into the ``price_state`` table under ``state_dir``."""
    wh = Warehouse(spark, f"{state_dir}/tables")
    run_available(stream_source(spark, base, "price_events"),
                  apply_once(wh, "price_state", lambda batch, _: merge_price_events(batch), after, merge_price_events),
                  f"{state_dir}/checkpoints/price_events")
    return wh


def stream_price_history_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The price history table built by streaming the price events in file order."""
    state_dir = run_dir(spark, "price-history-stream")
    wh = price_history_stream(spark, base, state_dir)
    return history_from_state(_read(wh, "price_state", PRICE_STATE))


# ---------------------------------------------------------------- listing details and the mart

FETCH_MERGE_SQL = """
SELECT w.* FROM (
  SELECT max_by(named_struct({fields}), struct(fetched_at, fetch_id)) AS w
  FROM {rows} WHERE status IS NOT NULL GROUP BY global_id, status)
UNION ALL
SELECT {columns} FROM (SELECT DISTINCT * FROM {rows} WHERE status IS NULL)
"""

FETCH_COLUMNS = ["fetch_id", "requested_id", "fetched_at", "error", *FLAT_COLUMNS]


def flatten_fetches(batch: DataFrame) -> DataFrame:
    """Successful, requested fetches of raw records, also of a stream of them, as flat rows."""
    batch.createOrReplaceTempView("fetch_batch_raw")
    return batch.sparkSession.sql(f"""
        SELECT fetch_id, requested_id, fetched_at, error, {FLATTEN_SELECT}
        FROM fetch_batch_raw
        WHERE error IS NULL AND global_id IS NOT NULL AND requested_id IS NOT NULL
          AND requested_id <> ''""")


def empty_fetch_state(spark: SparkSession) -> DataFrame:
    return flatten_fetches(spark.createDataFrame([], RAW_SCHEMAS["listing_records"])).select(*FETCH_COLUMNS)


def merge_fetches(rows: DataFrame) -> DataFrame:
    """Winning fetch per (listing, status) of flat rows; fetches without a status are kept once
    per fetch (copies collapse)."""
    rows.select(*FETCH_COLUMNS).createOrReplaceTempView("fetch_merge_rows")
    return rows.sparkSession.sql(FETCH_MERGE_SQL.format(
        fields=", ".join(f"'{c}', {c}" for c in FETCH_COLUMNS),
        columns=", ".join(FETCH_COLUMNS), rows="fetch_merge_rows"))


def mart_from_state(spark: SparkSession, base: str, fetches: DataFrame, prices: DataFrame) -> DataFrame:
    """The listings mart from the rows of the fetch and price states."""
    cat = Catalog(spark, base)
    fetches.createOrReplaceTempView("mart_state_fetches")
    details = spark.sql(detail_upsert_sql("mart_state_fetches"))
    details.createOrReplaceTempView("mart_state_details")
    history_from_state(prices).createOrReplaceTempView("mart_state_history")
    return spark.sql(mart_sql(cat, "mart_state_details", "mart_state_history"))


def stream_listing_refresh(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Stream detail fetches and price events, upsert both per batch and refresh the mart after
    every batch of either stream; the result is the mart after the last batch.

    A batch renews only the mart rows of its own listings.  Started again on the same
    ``state_dir`` (by default a new one), the job goes on with files that it has not seen."""
    state_dir = state_dir or run_dir(spark, "listing-refresh")
    wh = Warehouse(spark, f"{state_dir}/tables")

    def latest(rows: DataFrame) -> DataFrame:
        return pick_max(rows, ["global_id"], [F.col("refresh")])

    def refresh(table: str) -> Callable[[int], None]:
        def run(batch_id: int) -> None:
            touched = spark.read.parquet(f"{wh.root}/_batches/{table}/{batch_id}").select("global_id").distinct()
            states = (_read(wh, "fetch_state", lambda: empty_fetch_state(spark)), _read(wh, "price_state", PRICE_STATE))
            mart = mart_from_state(spark, base, *(rows.join(touched, "global_id", "left_semi") for rows in states))
            number = len(wh.snapshots("listings_mart"))
            rows = mart.withColumn("refresh", F.lit(number))
            whole = len(wh.current("listings_mart")) >= MERGE_EVERY
            wh.write("listings_mart", latest(wh.read("listings_mart").unionByName(rows)) if whole else rows, added=not whole)
        return run

    run_available(flatten_fetches(stream_source(spark, base, "listing_records")),
                  apply_once(wh, "fetch_state", lambda batch, _: merge_fetches(batch), refresh("fetch_state"), merge_fetches),
                  f"{state_dir}/checkpoints/listing_records")
    price_history_stream(spark, base, state_dir, refresh("price_state"))
    if not wh.exists("listings_mart"):
        return spark.createDataFrame([], SPECS["listings_mart"].schema).select(*MART_SUMMARY)
    return latest(wh.read("listings_mart").select(*MART_SUMMARY, "refresh")).select(*MART_SUMMARY)


# ---------------------------------------------------------------- alerts

# Mart columns an alert card shows.
ALERT_MART_COLUMNS = ["global_id", "title", "city", "postcode", "neighbourhood", "url",
                      "current_price", "living_area", "plot_area", "bedrooms", "rooms",
                      "energy_label", "price_per_sqm", "object_type", "house_type",
                      "construction_year", "offering_type"]


def alert_once_stream(predictions: DataFrame, mart: DataFrame, search: DataFrame, state_dir: str,
                      send: Callable[[str], None], min_elo: float = alerts.MIN_ELO,
                      now: dt.datetime | None = None) -> DataFrame:
    """For every batch of arriving predictions: select candidates against the ledger as it
    stands, send their payloads in order, then write the ledger with them added.  When a payload
    cannot be sent, the ledger of those before is written and the stream fails; started again, it
    replays the batch, finds these listings in the ledger and goes on with the rest."""
    spark = predictions.sparkSession
    wh = Warehouse(spark, f"{state_dir}/tables")
    # The mart and search snapshots every batch joins against are written once when the stream
    # starts, so a micro-batch reads them instead of deriving them again from the raw tables.
    mart = materialize(mart.select(*ALERT_MART_COLUMNS), "alert-mart")
    search = materialize(search.select("global_id", "broker_name", "last_seen_at"), "alert-search")

    def merge(batch: DataFrame, _: int) -> DataFrame:
        ledger = _read(wh, "notified", LEDGER)
        rows = alerts.candidate_rows(batch, mart, search, ledger, min_elo)
        payloads = alerts.render_payloads(rows, min_elo)
        at = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            return alerts.deliver(payloads, ledger, send, at)
        except alerts.DeliveryFailed as failure:
            wh.write("notified", failure.ledger)
            raise

    run_available(predictions, apply_once(wh, "notified", merge), f"{state_dir}/checkpoints/alerts")
    return _read(wh, "notified", LEDGER).selectExpr("global_id", "TRUE AS alerted")


# ---------------------------------------------------------------- hourly counts

def hourly_price_event_counts(events: DataFrame, lateness_hours: int = 6) -> DataFrame:
    """Hourly counts per source as a watermarked stream that sees one row per batch would
    produce: a row counts unless its ``fetched_at`` lies more than ``lateness_hours`` below
    the greatest ``fetched_at`` of the rows that arrived before it.

    ``events`` carries ``arrival`` columns ``file`` and ``row`` giving the arrival order.  The
    running maximum is computed over range partitions of that order, so no task sees all rows.
    """
    seen = running_max_before(events, ["file", "row"], "fetched_at", "max_before")
    seen.createOrReplaceTempView("hourly_arrivals")
    return events.sparkSession.sql(f"""
        SELECT date_trunc('hour', fetched_at) AS hour, source, count(*) AS events,
               count(DISTINCT global_id) AS listings
        FROM hourly_arrivals
        WHERE max_before IS NULL OR fetched_at >= max_before - make_dt_interval(0, {int(lateness_hours)})
        GROUP BY date_trunc('hour', fetched_at), source""")


def stream_hourly_price_events(spark: SparkSession, base: str) -> DataFrame:
    """Hourly price-event counts per source with a six-hour watermark, rows in file order."""
    events = spark.read.schema(RAW_SCHEMAS["price_events"]).parquet(raw_path(base, "price_events"))
    return hourly_price_event_counts(events.selectExpr(
        "global_id", "source", "fetched_at", "_metadata.file_path AS file", "_metadata.row_index AS row"))


def hourly_counts_live(events: DataFrame, lateness_hours: int = 6) -> DataFrame:
    """The same counts as a continuous stream with Spark's own watermark (update output):
    rows more than ``lateness_hours`` behind the greatest time seen in earlier batches are
    dropped; listings are estimated with HyperLogLog because exact distinct counts are not
    available in streaming aggregations."""
    return (events.withWatermark("fetched_at", f"{int(lateness_hours)} hours")
            .groupBy(F.window("fetched_at", "1 hour").start.alias("hour"), "source")
            .agg(F.count("*").alias("events"),
                 F.approx_count_distinct("global_id").alias("listings")))


# ---------------------------------------------------------------- search sessions

SESSIONS_SQL = """
WITH marked AS (
  SELECT *, CASE WHEN unix_micros(first_at) - unix_micros(lag(last_at) OVER w) <= {width}
                 THEN 0 ELSE 1 END AS starts
  FROM {buckets} WINDOW w AS (PARTITION BY search_id ORDER BY bucket)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY search_id ORDER BY bucket
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM marked)
SELECT search_id, min(first_at) AS session_start, max(last_at) AS session_end,
       CAST(sum(responses) AS BIGINT) AS responses, CAST(sum(failed) AS BIGINT) AS failed
FROM numbered GROUP BY search_id, session
"""


def session_buckets(responses: DataFrame, gap_hours: int) -> DataFrame:
    """Responses folded into per-(search, gap-wide time bucket) aggregates.  Two responses in one
    bucket are at most one gap apart, so buckets never split a session."""
    width = int(gap_hours) * 3600 * 1_000_000
    responses.createOrReplaceTempView("session_responses")
    return responses.sparkSession.sql(f"""
        SELECT search_id, floor(unix_micros(fetched_at) / {width}) AS bucket,
               min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS responses,
               count_if(http_status <> 200) AS failed
        FROM session_responses WHERE fetched_at IS NOT NULL GROUP BY ALL""")


def sessions_from_buckets(buckets: DataFrame, gap_hours: int) -> DataFrame:
    """Sessions per saved search: a gap strictly above ``gap_hours`` starts a new one."""
    buckets.createOrReplaceTempView("session_buckets")
    return buckets.sparkSession.sql(SESSIONS_SQL.format(
        width=int(gap_hours) * 3600 * 1_000_000, buckets="session_buckets"))


# The final sessions in DuckDB SQL over the raw table, for tests (two-hour gap).
SEARCH_SESSIONS_DUCKDB = """
WITH responses AS (
  SELECT response_id, any_value(search_id) AS search_id, any_value(fetched_at) AS fetched_at,
         any_value(http_status) AS http_status
  FROM search_pages GROUP BY response_id),
times AS (
  SELECT search_id, fetched_at, count(*) AS n, count(*) FILTER (WHERE http_status <> 200) AS bad
  FROM responses GROUP BY search_id, fetched_at),
gaps AS (
  SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (
              PARTITION BY search_id ORDER BY fetched_at)) AS since_previous
  FROM times),
numbered AS (
  SELECT *, sum(CASE WHEN since_previous IS NULL OR since_previous > 7200000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY search_id ORDER BY fetched_at ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps)
SELECT search_id, min(fetched_at) AS session_start, max(fetched_at) AS session_end,
       sum(n) AS responses, sum(bad) AS failed
FROM numbered GROUP BY search_id, session
"""


def merge_responses(rows: DataFrame) -> DataFrame:
    """Every stored response once."""
    return rows.dropDuplicates(["response_id"])


def stream_search_sessions(spark: SparkSession, base: str, gap_hours: int = 2) -> DataFrame:
    """Stream stored search responses and report the sessions of every saved search, late responses
    included.

    The state table holds the times of all responses, each stored response once, so that the stream
    itself need not remember which ones it has seen."""
    state_dir = run_dir(spark, "search-sessions")
    wh = Warehouse(spark, f"{state_dir}/tables")
    columns = [c.split(" ")[0] for c in RESPONSES.split(", ")]
    run_available(stream_source(spark, base, "search_pages").select(*columns),
                  apply_once(wh, "responses", lambda batch, _: merge_responses(batch), combine=merge_responses),
                  f"{state_dir}/checkpoints/search_pages")
    return sessions_from_buckets(session_buckets(merge_responses(_read(wh, "responses", RESPONSES)), gap_hours), gap_hours)
