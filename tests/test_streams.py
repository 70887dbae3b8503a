"""Streams over tables that arrive in several files give the tables of the batch jobs."""

from __future__ import annotations

import pytest

from estatelake.plans import history, mart
from estatelake.sources.warehouse import Warehouse
from estatelake.streaming import jobs
from tests.compare import duckdb_rows, normalised


@pytest.fixture
def arriving(spark, sf001, tmp_path):
    """The raw tables of listings, each cut into three files."""
    for table in ("listing_records", "price_events"):
        rows = spark.read.parquet(f"{sf001}/{table}.parquet")
        rows.repartition(3, "fetch_id").write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def added(wh: Warehouse, table: str) -> list[bool]:
    return [path.endswith("-added") for _, _, path in wh.snapshots(table)]


@pytest.mark.parametrize("merge_every", [50, 2])
def test_batches_add_up_to_the_batch_tables(spark, sf001, arriving, monkeypatch, merge_every):
    monkeypatch.setattr(jobs, "MERGE_EVERY", merge_every)
    monkeypatch.setattr(jobs, "raw_path", lambda base, table: f"{base}/{table}.parquet/")
    state = f"{arriving}/state"
    found = normalised(jobs.stream_listing_refresh(spark, arriving, state).collect())
    assert found == normalised(mart.build_listings_mart(spark, sf001).select(*mart.MART_SUMMARY).collect())

    wh = Warehouse(spark, f"{state}/tables")
    assert added(wh, "price_state") == [True, True, merge_every > 2]
    prices = jobs.history_from_state(wh.read("price_state"))
    expected = history.ingest_price_history(spark, sf001)
    assert normalised(prices.select(*expected.columns).collect()) == normalised(expected.collect())

    # nothing new has arrived
    assert normalised(jobs.stream_listing_refresh(spark, arriving, state).collect()) == found
    assert len(wh.snapshots("price_state")) == 3


def test_many_files_are_read_in_few_batches(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/price_events.parquet")
    rows.repartition(20, "fetch_id").write.parquet(f"{tmp_path}/price_events.parquet")
    wh = jobs.price_history_stream(spark, str(tmp_path), f"{tmp_path}/state")
    assert 1 < len(wh.snapshots("price_state")) <= jobs.CATCH_UP_BATCHES
    expected = history.ingest_price_history(spark, sf001)
    found = jobs.history_from_state(wh.read("price_state")).select(*expected.columns)
    assert normalised(found.collect()) == normalised(expected.collect())


def test_rows_of_one_large_file_are_merged_by_several_tasks(spark, tmp_path):
    # made-up events: four fetches of each key, the latest fetch has the greatest price
    spark.range(0, 400_000, 1, 1).selectExpr(
        "CAST(id % 100000 AS STRING) AS global_id", "id AS price", "sha1(CAST(id AS STRING)) AS human_price",
        "'1 jan, 2026' AS date", "'2026-01-01' AS timestamp", "'Portal' AS source", "'asking_price' AS status",
        "id AS fetch_id", "timestamp_seconds(1767225600 + id) AS fetched_at",
    ).write.parquet(f"{tmp_path}/price_events.parquet")
    wh = jobs.price_history_stream(spark, str(tmp_path), f"{tmp_path}/state")
    assert len(wh.snapshots("price_state")) == 1
    batch = spark.read.parquet(f"{wh.root}/_batches/price_state/0")
    assert batch.select("_metadata.file_name").distinct().count() > 1
    found = jobs.history_from_state(wh.read("price_state"))
    assert found.selectExpr("count(*)", "min(price)", "max(price)").first() == (100_000, 300_000, 399_999)


def test_sessions_count_responses_stored_in_several_files_once(spark, sf001, tmp_path, monkeypatch):
    rows = spark.read.parquet(f"{sf001}/search_pages.parquet")
    for _ in range(2):
        rows.repartition(2, "response_id").write.mode("append").parquet(f"{tmp_path}/search_pages.parquet")
    monkeypatch.setattr(jobs, "run_dir", lambda spark, label: f"{tmp_path}/{label}")
    found = jobs.stream_search_sessions(spark, str(tmp_path))
    _, expected = duckdb_rows(sf001, jobs.SEARCH_SESSIONS_DUCKDB)
    assert normalised(found.collect()) == normalised(expected)
    # only the state table remembers responses, not a second state inside the stream
    checkpoint = tmp_path / "search-sessions" / "checkpoints" / "search_pages"
    assert checkpoint.exists() and not (checkpoint / "state").exists()
