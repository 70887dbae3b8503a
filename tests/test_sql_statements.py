"""Each query with a plain-SQL statement of its result is compared with that statement in DuckDB,
over the regular test tables and over the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from estatelake.plans import (builds, details, history, oracles, predictions, quality, ratings, search,
                              upkeep, worklists)
from estatelake.streaming import jobs
from tests.compare import assert_same_rows

QUERIES = {
    "ratings_rollup": ratings.ratings_rollup,
    "head_to_head_records": ratings.head_to_head_records,
    "most_compared_listings": ratings.most_compared_listings,
    "comparison_chain_breaks": ratings.comparison_chain_breaks,
    "ingest_price_history": history.ingest_price_history,
    "latest_asking_price": history.latest_asking_price,
    "latest_sold_price": history.latest_sold_price,
    "duplicate_price_event_keys": history.duplicate_price_event_keys,
    "orphan_price_events": quality.orphan_price_events,
    "check_failure_trend": quality.check_failure_trend,
    "flaky_checks": quality.flaky_checks,
    "ingest_run_summary": details.ingest_run_summary,
    "prune_quality_logs": upkeep.prune_logs,
    "status_transitions": details.status_transitions,
    "unaccepted_domain_values": quality.unaccepted_domain_values,
    "parse_search_hits": search.parse_search_hits,
    "search_hit_frequency": search.search_hit_frequency,
    "active_supply_daily": search.active_supply_daily,
    "listing_visibility_spells": search.listing_visibility_spells,
    "expire_unseen_listings": search.expire_unseen_listings,
    "saved_search_news": search.saved_search_news,
    "heavy_hitter_listings": search.heavy_hitter_listings,
    "flatten_listing": details.flatten_listing,
    "cascade_stale_details": worklists.cascade_stale_details,
    "detail_worklist": worklists.detail_worklist,
    "history_worklist": worklists.history_worklist,
    "stream_search_sessions": jobs.stream_search_sessions,
    "blocked_table_refreshes": builds.blocked_table_refreshes,
    "upsert_predictions": predictions.upsert_predictions,
    "scoring_batch_summary": predictions.scoring_batch_summary,
    "check_source_freshness": quality.check_source_freshness,
}


def test_every_statement_has_a_query():
    assert set(oracles.ORACLES) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql_statement(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(QUERIES[name](spark, base), base, oracles.ORACLES[name])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_batch_sessions_match_the_stream_statement(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(search.stream_search_sessions_batch(spark, base).select(
        "search_id", "session_start", "session_end", "responses", "failed"),
        base, jobs.SEARCH_SESSIONS_DUCKDB)
