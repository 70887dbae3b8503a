"""DuckDB statements of the queries whose results can be written in plain SQL.

Each statement reads the raw tables as views named after them and returns the same columns as
the Spark query of the same name; the tests run both and compare the rows.
"""

from estatelake.plans import builds, details, history, predictions, quality, ratings, search, worklists
from estatelake.streaming import jobs

ORACLES = {
    "ratings_rollup": ratings.RATINGS_ROLLUP_DUCKDB,
    "head_to_head_records": ratings.HEAD_TO_HEAD_DUCKDB,
    "most_compared_listings": ratings.MOST_COMPARED_DUCKDB,
    "comparison_chain_breaks": ratings.CHAIN_BREAKS_DUCKDB,
    "ingest_price_history": history.PRICE_HISTORY_DUCKDB,
    "latest_asking_price": history.LATEST_ASKING_DUCKDB,
    "latest_sold_price": history.LATEST_SOLD_DUCKDB,
    "duplicate_price_event_keys": history.DUPLICATE_EVENT_KEYS_DUCKDB,
    "orphan_price_events": quality.ORPHAN_EVENTS_DUCKDB,
    "check_failure_trend": quality.FAILURE_TREND_DUCKDB,
    "flaky_checks": quality.FLAKY_CHECKS_DUCKDB,
    "ingest_run_summary": details.RUN_SUMMARY_DUCKDB,
    "prune_quality_logs": quality.PRUNE_LOGS_DUCKDB,
    "status_transitions": details.STATUS_TRANSITIONS_DUCKDB,
    "unaccepted_domain_values": quality.DOMAIN_VALUES_DUCKDB,
    "parse_search_hits": search.PARSE_HITS_DUCKDB,
    "search_hit_frequency": search.HIT_FREQUENCY_DUCKDB,
    "active_supply_daily": search.ACTIVE_SUPPLY_DUCKDB,
    "listing_visibility_spells": search.VISIBILITY_SPELLS_DUCKDB,
    "expire_unseen_listings": search.EXPIRED_DUCKDB,
    "saved_search_news": search.SEARCH_NEWS_DUCKDB,
    "heavy_hitter_listings": search.HEAVY_HITTERS_DUCKDB,
    "flatten_listing": details.FLATTEN_DUCKDB,
    "cascade_stale_details": worklists.CASCADE_STALE_DUCKDB,
    "detail_worklist": worklists.DETAIL_WORKLIST_DUCKDB,
    "history_worklist": worklists.HISTORY_WORKLIST_DUCKDB,
    "stream_search_sessions": jobs.SEARCH_SESSIONS_DUCKDB,
    "blocked_table_refreshes": builds.BLOCKED_DUCKDB,
    "upsert_predictions": predictions.LATEST_PREDICTIONS_DUCKDB,
    "scoring_batch_summary": predictions.SCORING_BATCHES_DUCKDB,
    "check_source_freshness": quality.FRESHNESS_DUCKDB,
}
