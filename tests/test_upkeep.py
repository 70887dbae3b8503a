"""Jobs that write the maintained tables: what is returned, what is stored and what a second run does."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest

from estatelake.plans import details, history, mart, search, upkeep
from estatelake.plans.builds import publish_mart
from estatelake.sources.catalog import Catalog
from estatelake.sources.store import ConstraintViolation, Store


@pytest.fixture
def store(spark):
    return Store(spark, f"upkeep_{uuid.uuid4().hex[:8]}")


def rows_of(df) -> Counter:
    return Counter(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingested_tables_are_stored_with_their_counts(spark, request, store, folder):
    base = request.getfixturevalue(folder)
    for table, load, made in [("search_results", upkeep.load_search_results, search.ingest_search_results),
                              ("listing_details", upkeep.load_listing_details, details.ingest_listing_details),
                              ("price_history", upkeep.load_price_history, history.ingest_price_history)]:
        expected = rows_of(made(spark, base))
        assert rows_of(load(spark, base, store=store)) == expected
        assert rows_of(store.read(table)) == expected
    counts = {r.table_name: r.counts for r in store.read("job_counts").collect()}
    found = store.read("search_results")
    assert counts["search_results"] == {"written": found.count(), "expired": found.where("NOT is_active").count()}
    assert counts["listing_details"]["written"] == store.read("listing_details").count()
    fetches = Catalog(spark, base).table("listing_records").select("fetch_id").distinct().count()
    assert counts["listing_details"]["attempts"] + counts["listing_details"]["skipped"] == fetches
    assert store.read("rejected_responses").count() == search.search_quarantine(spark, base).count() > 0
    assert store.read("price_history_loads").agg({"rows_written": "sum"}).first()[0] == store.read("price_history").count()


def test_a_published_mart_is_returned_and_a_failed_check_stops_the_job(spark, sf001, store, monkeypatch):
    expected = rows_of(mart.build_listings_mart(spark, sf001))
    assert rows_of(upkeep.publish_listings_mart(spark, sf001, store)) == expected
    assert store.read("check_results").where("status <> 'pass'").count() == 0
    monkeypatch.setattr("estatelake.plans.builds.LISTING_STATUSES", ["sold"])
    with pytest.raises(ConstraintViolation) as failure:
        upkeep.publish_listings_mart(spark, sf001, store)
    others = mart.build_listings_mart(spark, sf001).where("status <> 'sold'").count()
    assert failure.value.broken == {"listings_mart.accepted_values_status": others}
    assert rows_of(store.read("listings_mart")) == expected
    assert publish_mart(spark, sf001, store) == {t: ["listings_mart"] for t in ("listings_mart", "sample_listings")}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_a_refresh_takes_only_what_was_loaded_later(spark, request, store, folder):
    base = request.getfixturevalue(folder)
    whole = {r.global_id: r for r in mart.build_listings_mart(spark, base).select(*mart.MART_SUMMARY).collect()}
    early = {r.global_id: r for r in mart.mart_before(spark, base).select(*mart.MART_SUMMARY).collect()}
    mark = max(r.ingested_at for r in early.values())
    expected = early | {i: r for i, r in whole.items() if r.ingested_at > mark}
    assert rows_of(upkeep.refresh_listings_mart(spark, base)) == Counter(
        map(str, spark.createDataFrame(list(expected.values()), mart.build_listings_mart(spark, base).select(
            *mart.MART_SUMMARY).schema).select(*sorted(mart.MART_SUMMARY)).collect()))
    assert {r.global_id for r in upkeep.refresh_listings_mart(spark, base, store).collect()} == set(whole)
    before = rows_of(store.read("listings_mart"))
    upkeep.refresh_listings_mart(spark, base, store)
    assert rows_of(store.read("listings_mart")) == before


def test_logs_runs_and_comparisons_are_rewritten(spark, odd, store):
    cat = Catalog(spark, odd)
    kept = upkeep.prune_logs(spark, odd, store=store)
    assert kept.where("table_name = 'check_results'").count() == store.read("check_results").count()
    assert kept.where("table_name = 'check_artifacts'").count() == store.read("check_artifacts").count()
    deleted = {r.table_name: r.counts["deleted"] for r in store.read("job_counts").collect()}
    for table, count in deleted.items():
        assert count == cat.table(table).count() - store.read(table).count()
    old = {r.run_id for r in upkeep.delete_old_runs(spark, odd, keep=1, store=store).collect()}
    left = {r.run_id for r in store.read("model_runs").collect()}
    assert old and left and not old & left and old | left == {r.run_id for r in cat.table("model_runs").collect()}
    log = upkeep.extend_comparison_log(spark, odd, store=store)
    assert log.count() == cat.table("comparisons").count() == store.read("comparisons").count()
    assert store.read("rejected_comparisons").count() == 0


def test_checks_are_logged_with_each_run(spark, sf001, store):
    results = upkeep.log_quality_checks(spark, sf001, store).collect()
    upkeep.log_quality_checks(spark, sf001, store)
    logged = store.read("check_results")
    assert logged.count() == 2 * len(results) and logged.select("invocation_id").distinct().count() == 2
    before = logged.count()
    sample = upkeep.refresh_sample(spark, sf001, 70, store)
    assert rows_of(sample) == rows_of(mart.refresh_rating_sample(spark, sf001, 70))
    assert before + 1 == store.read("check_results").count()
