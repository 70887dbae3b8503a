"""The replayed ingestion cycle against a plain loop over the hours, and the tables it leaves."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import defaultdict

import pytest

from estatelake.plans.cycle import ingest_cycle_replay
from estatelake.sources.store import Store
from tests.compare import duckdb_rows

WEEK, HOUR = dt.timedelta(days=7), dt.timedelta(hours=1)


def rows_by_hour(folder: str, sql: str) -> dict[dt.datetime, list[tuple]]:
    """Rows of a statement by the hour of their first column, in its order."""
    out = defaultdict(list)
    for row in sorted(duckdb_rows(folder, sql)[1], key=lambda r: r[:2]):
        out[row[0].replace(tzinfo=None, minute=0, second=0, microsecond=0)].append(row)
    return out


def plain_cycle(folder: str):
    """One hour after the other over whole tables kept in dictionaries."""
    pages = rows_by_hour(folder, "SELECT DISTINCT fetched_at, response_id, http_status, body FROM search_pages")
    fetches = rows_by_hour(folder, """SELECT fetched_at, fetch_id, requested_id, error, global_id, property_details.status
        FROM listing_records QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1""")
    prices = rows_by_hour(folder, "SELECT fetched_at, fetch_id, global_id, date, source, status FROM price_events")
    seen, active, details, priced, keys, report = {}, {}, {}, {}, set(), []
    for hour in sorted({*pages, *fetches, *prices}):
        now, hits = hour + HOUR, 0
        for at, _, status, body in pages[hour]:
            try:
                found = json.loads(body)["hits"]["hits"] if status == 200 else []
            except ValueError:
                found = []
            for hit in found:
                listing = hit["_source"].get("id")
                if listing is not None:
                    hits += 1
                    seen[str(listing)], active[str(listing)] = at.replace(tzinfo=None), True
        if hits:
            active = {g: on and not seen[g] < now - WEEK for g, on in active.items()}
        of = defaultdict(list)
        for (g, _), is_stale in details.items():
            of[g].append(is_stale)
        due = {g for g, on in active.items() if on and (not of[g] or any(of[g]))}
        good = bad = 0
        for _, fetch_id, requested, error, g, status in fetches[hour]:
            if requested in due:
                if error is None and g == requested:
                    good += 1
                    details[g, status or (fetch_id,)] = False
                else:
                    bad += 1
        details = {key: is_stale or not active[key[0]] for key, is_stale in details.items()}
        due_histories = {g for g, _ in details if active[g] and (g not in priced or priced[g] < now - WEEK)}
        events = 0
        for at, _, g, *rest in prices[hour]:
            if g in due_histories:
                events += 1
                priced[g] = at.replace(tzinfo=None)
                keys.add((g, *rest))
        report.append((hour, hits, sum(not on for on in active.values()), len(due), good, bad,
                       sum(details.values()), len(due_histories), events))
    return report, active, details, keys


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replay_matches_a_loop_over_the_hours(spark, request, folder):
    base = request.getfixturevalue(folder)
    store = Store(spark, f"cycle_{uuid.uuid4().hex[:8]}")
    report, active, details, keys = plain_cycle(base)
    found = ingest_cycle_replay(spark, base, store).orderBy("cycle").collect()
    assert sum(r[4] for r in report) > 0 and sum(r[8] for r in report) > 0
    assert [tuple(r) for r in found] == report
    assert {r.global_id: r.is_active for r in store.read("search_results").collect()} == active
    assert sorted((r.global_id, r.status or "", r.is_stale) for r in store.read("listing_details").collect()) == sorted(
        (g, status if isinstance(status, str) else "", is_stale) for (g, status), is_stale in details.items())
    whole = [r for r in store.read("price_history").collect() if None not in (r.date, r.source, r.status)]
    assert {(r.global_id, r.date, r.source, r.status) for r in whole} == {k for k in keys if None not in k}
    assert len(whole) == len({(r.global_id, r.date, r.source, r.status) for r in whole})
