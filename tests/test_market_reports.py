"""Market reports and the rescoring worklist against plain Python over the same listings."""

from __future__ import annotations

import re
import statistics
from collections import defaultdict

import pytest

from estatelake.plans import details, mart, predictions


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_postcode_areas(spark, base):
    groups = defaultdict(list)
    for r in mart.build_listings_mart(spark, base).collect():
        area, month = re.sub(r"\s", "", r.postcode or "")[:4], (r.publication_date or "")[:7]
        if r.price_per_sqm is not None and r.offering_type == "buy" and re.fullmatch("[0-9]{4}", area) \
                and re.fullmatch("[0-9]{4}-(0[1-9]|1[0-2])", month):
            groups[area, f"{month[:4]}-Q{(int(month[5:]) + 2) // 3}"].append(r.price_per_sqm)
    found = {(r[0], r[1]): tuple(r)[2:] for r in mart.price_per_sqm_by_postcode_area(spark, base).collect()}
    assert found == {k: (len(v), statistics.median(v), pytest.approx(statistics.mean(v))) for k, v in groups.items()} != {}


def test_unsold_share(spark, base):
    ended = {r.global_id: r for r in mart.days_on_market(spark, base).collect()}
    homes = defaultdict(list)
    for r in mart.build_listings_mart(spark, base).selectExpr(
            "global_id", "city", "offering_type", "datediff(ingested_at, try_to_date(publication_date, 'yyyy-MM-dd')) AS age").collect():
        end = ended.get(r.global_id)
        day = end.days if end else r.age
        if r.offering_type == "buy" and day is not None and day >= 0:
            homes[r.city and r.city.strip().upper()].append((day, end is not None and end.outcome == "sold"))
    expected = {}
    for city, rows in homes.items():
        share = 1.0
        for day in sorted({day for day, sale in rows if sale}):
            at_risk, sold = sum(d >= day for d, _ in rows), rows.count((day, True))
            share *= 1 - sold / at_risk
            expected[city, day] = (at_risk, sold, pytest.approx(share))
    assert {(r.city, r.day): tuple(r)[2:] for r in mart.unsold_share_by_days(spark, base).collect()} == expected != {}


def test_changed_listings_are_scored_again(spark, base):
    fetches = defaultdict(list)
    times = {r.fetch_id: r.fetched_at for r in spark.read.parquet(f"{base}/listing_records.parquet").select("fetch_id", "fetched_at").collect()}
    for r in details.flatten_listing(spark, base).collect():
        fetches[r.global_id].append((times[r.fetch_id], r.fetch_id, {
            "bedrooms": r.bedrooms, "construction_year": r.construction_year, "living_area": r.living_area, "price": r.price,
            "rooms": r.rooms, "energy_label": r.energy_label and r.energy_label.strip().upper()}))
    expected = {}
    for p in predictions.upsert_predictions(spark, base).collect():
        own = sorted(fetches[p.global_id], key=lambda f: f[:2])
        before = [f for f in own if f[0] <= p.scored_at]
        changed = sorted(k for k in own[-1][2] if own[-1][2][k] != before[-1][2][k]) if before else []
        if changed:
            expected[p.global_id] = (p.predicted_elo, p.run_id, p.scored_at, changed)
    assert {r[0]: tuple(r)[1:] for r in predictions.rescore_worklist(spark, base).collect()} == expected
