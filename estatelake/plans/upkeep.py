"""Jobs that keep the tables up to date.

Each makes the next state of a table with the functions of the other modules, writes it to the store
behind the table's constraints, records what was counted and returns the table as written.  Without a
store of their own they use one that belongs to the folder of raw tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators.mutations import incremental_merge
from estatelake.operators.stats import materialize
from estatelake.plans import details, history, mart, model, quality, ratings, search
from estatelake.plans.builds import publish_mart
from estatelake.sources.catalog import Catalog
from estatelake.sources.store import ConstraintViolation, Store, store_of


def record_counts(store: Store, table: str, counts: DataFrame) -> None:
    """Add a job's counts (one row, a column for each) to the log of counts."""
    row = {name: int(value or 0) for name, value in counts.first().asDict().items()}
    store.append("job_counts", store.spark.createDataFrame(
        [(table, row, dt.datetime.now(dt.timezone.utc))],
        "table_name string, counts map<string, bigint>, counted_at timestamp"))


def load_search_results(spark: SparkSession, base: str, now: dt.datetime | None = None,
                        store: Store | None = None) -> DataFrame:
    """Replay the stored search responses into the search table and expire unseen listings.

    Responses that failed or do not parse are set aside with the reason.
    """
    store = store or store_of(spark, base)
    written = store.replace("search_results", search.ingest_search_results(spark, base, now))
    store.replace("rejected_responses", search.search_quarantine(spark, base))
    record_counts(store, "search_results", written.selectExpr("count(*) AS written", "count_if(NOT is_active) AS expired"))
    return written


def load_listing_details(spark: SparkSession, base: str, now: dt.datetime | None = None,
                         store: Store | None = None) -> DataFrame:
    """Write the detail table from all successful fetches, stale where search has lost the listing."""
    store = store or store_of(spark, base)
    written = store.replace("listing_details", details.ingest_listing_details(spark, base, now))
    record_counts(store, "listing_details", details.ingest_run_summary(spark, base)
                  .selectExpr("sum(attempts) AS attempts", "sum(skipped) AS skipped", "sum(errors) AS errors")
                  .crossJoin(written.selectExpr("count(*) AS written")))      # one row each
    return written


def load_price_history(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Write the price history from all fetched events, and how many of its rows each fetch gave."""
    store = store or store_of(spark, base)
    written = store.replace("price_history", history.ingest_price_history(spark, base))
    store.replace("price_history_loads", written.groupBy(F.col("ingested_at").alias("fetched_at"))
                  .agg(F.count("*").alias("rows_written")))
    return written


def publish_listings_mart(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Publish the listings mart with its price history and rating sample, and return the mart.

    All checks are logged.  When one fails that the mart depends on, the old mart stays and the job
    fails with ``ConstraintViolation``.
    """
    store = store or store_of(spark, base)
    blame = publish_mart(spark, base, store).get("listings_mart")
    if blame:
        failed = store.read("check_results").where(F.col("table_name").isin(blame) & (F.col("status") == "fail"))
        newest = failed.groupBy("check_id").agg(F.max_by("failures", "created_at").alias("failures"))
        raise ConstraintViolation("listings_mart", {r["check_id"]: r["failures"] for r in newest.collect()})
    return store.read("listings_mart")


def refresh_listings_mart(spark: SparkSession, base: str, store: Store | None = None, cutoff: dt.datetime | None = None,
                          full_refresh: bool = False) -> DataFrame:
    """Replace the rows of the mart whose listings were loaded after its newest row.

    Without a ``store`` the refresh starts from a mart of the fetches before ``cutoff`` (by default
    the median fetch time).
    """
    if store is None:
        store = store_of(spark, base, "refreshed")
        store.replace("listings_mart", mart.mart_before(spark, base, cutoff))
    merged = incremental_merge(store.read("listings_mart"), Catalog(spark, base).table("listings_mart"),
                               full_refresh=full_refresh)
    return store.replace("listings_mart", merged).select(*mart.MART_SUMMARY)


def refresh_sample(spark: SparkSession, base: str, size: int = 100, store: Store | None = None) -> DataFrame:
    """Write the rating sample; members that the mart no longer has stay, and a warning counts them."""
    store = store or store_of(spark, base, "refreshed")
    written = store.replace("sample_listings", mart.refresh_rating_sample(spark, base, size))
    known = Catalog(spark, base).table("listings_mart").select("global_id")
    missing = written.join(known, "global_id", "left_anti").count()
    store.log_checks([("relationships_global_id_listings_mart", "sample_listings", "warn" if missing else "pass", missing)])
    return written


def log_quality_checks(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Run the declared checks, add their results to the check log and return them."""
    store = store or store_of(spark, base)
    results = materialize(quality.run_quality_checks(spark, base), "quality-checks")
    store.append("check_results", results.select(
        F.lit(uuid.uuid4().hex).alias("invocation_id"), F.concat_ws(".", "table_name", "check_name").alias("check_id"),
        "table_name", "status", "failures", F.current_timestamp().alias("created_at")))
    return results


def prune_logs(spark: SparkSession, base: str, now: dt.datetime | None = None, days: int = 7,
               store: Store | None = None) -> DataFrame:
    """Rewrite the check log without old results, and the check definitions with the newest of each.

    Returns the kept rows of both by table, key and time.
    """
    store = store or store_of(spark, base, "pruned")
    results, definitions = quality.kept_logs(spark, base, now, days)
    results, definitions = store.replace("check_results", results), store.replace("check_artifacts", definitions)
    for table, deleted in quality.quality_log_deletions(spark, base, now, days).collect():
        record_counts(store, table, spark.createDataFrame([(deleted,)], "deleted bigint"))
    return (results.selectExpr("'check_results' AS table_name", "CAST(result_id AS STRING) AS row_key", "created_at AS kept_time")
            .unionAll(definitions.selectExpr("'check_artifacts'", "unique_id", "generated_at")))


def delete_old_runs(spark: SparkSession, base: str, keep: int = 3, store: Store | None = None) -> DataFrame:
    """Rewrite the runs table with the newest ``keep`` runs of each experiment and return the others.

    Their saved models are left to the file system's retention rules.
    """
    store = store or store_of(spark, base, "pruned")
    old = materialize(model.retain_runs(spark, base, keep), "old-runs")
    runs = Catalog(spark, base).table("model_runs").withColumn("importances", F.lit(None))
    store.replace("model_runs", runs.join(old.select("run_id"), "run_id", "left_anti"))
    return old


def extend_comparison_log(spark: SparkSession, base: str, now: dt.datetime | None = None,
                          store: Store | None = None) -> DataFrame:
    """Write the comparison log with a batch appended; rows that lack a required field are set aside."""
    store = store or store_of(spark, base)
    log, rejected = ratings.appended_batch(spark, base, now)
    written = store.replace("comparisons", log)
    store.replace("rejected_comparisons", rejected.withColumnRenamed("seq", "id"))
    return written
