"""Comparable sales, outdated details and the value of alerts against plain Python over whole tables."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import pytest

from estatelake.plans import comparables, details, mart, predictions, search, worklists


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def distance(a, b) -> float:
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 2 * 6371.0 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def expected_estimates(homes, sales) -> dict:
    """Every home against every sale."""
    result = {}
    for h in homes:
        near = sorted((distance((h.latitude, h.longitude), (s.sale_latitude, s.sale_longitude)), s.sale_id, s.per_sqm)
                      for s in sales if s.object_type == h.object_type and abs(s.sale_area - h.living_area) * 5 <= h.living_area)[:5]
        result[h.global_id] = (len(near), pytest.approx(near[-1][0], abs=1e-6) if near else None,
                               pytest.approx(sorted(n[2] for n in near)) if near else None)
    return result


def test_comparable_sales(spark, base):
    columns = "CAST(sold_price AS DOUBLE) / nullif(living_area, 0) AS per_sqm"
    rows = mart.build_listings_mart(spark, base).selectExpr("*", columns, "living_area AS sale_area", "global_id AS sale_id",
                                                            "latitude AS sale_latitude", "longitude AS sale_longitude").collect()
    rows = [r for r in rows if r.offering_type == "buy" and (r.living_area or 0) > 0 and None not in (r.latitude, r.longitude)]
    expected = expected_estimates([r for r in rows if r.status == "available" and not r.is_sold],
                                  [r for r in rows if r.is_sold and r.sold_price > 0 and r.object_type is not None])
    by_id = {r.global_id: r for r in rows}
    found = comparables.comparable_sales_estimate(spark, base).collect()
    assert {r.global_id for r in found} == set(expected) != set() and len(found) == len(expected)
    for r in found:
        n, farthest, prices = expected[r.global_id]
        home = by_id[r.global_id]
        estimate = home.living_area * statistics.median(prices.expected) if n else None
        assert (r.comparables, r.farthest_km) == (n, farthest)
        assert r.estimate == (pytest.approx(estimate) if n else None)
        assert r.asking_ratio == (pytest.approx(home.current_price / estimate) if n and home.current_price is not None else None)


def test_nearest_sales_in_dense_and_empty_places(spark):
    # made-up homes: many at one point, some at the edge of the map, one far from all others
    places = [(52.0, 5.0)] * 40 + [(52.0 + i / 977, 5.0 - i / 613) for i in range(60)] + [(0.0, 179.999), (0.0, -179.999), (89.9, 10.0)]
    sales = [(f"s{i:03}", "house", 80 + i % 50, lat, lon, float(i)) for i, (lat, lon) in enumerate(places)]
    homes = [(f"h{i:03}", kind, area, lat, lon, 1) for i, (kind, area, (lat, lon)) in enumerate(
        [("house", 100, (52.0, 5.0)), ("house", 100, (52.03, 4.96)), ("house", 90, (-0.001, 179.9995)), ("house", 100, (-40.0, -100.0)),
         ("house", 100, (89.95, -170.0)), ("flat", 100, (52.0, 5.0)), (None, 100, (52.0, 5.0)), ("house", 1, (52.0, 5.0))])]
    home_rows = spark.createDataFrame(homes, "global_id string, object_type string, living_area int, latitude double, longitude double, current_price int")
    sale_rows = spark.createDataFrame(sales, "sale_id string, object_type string, sale_area int, sale_latitude double, "
                                             "sale_longitude double, per_sqm double").selectExpr(
        "*", comparables.AREA_BAND.format(area="sale_area") + " AS band")
    found = {r.global_id: (r.comparables, r.farthest_km, r.per_sqm) for r in comparables.nearest_sales(home_rows, sale_rows).collect()}
    assert found == expected_estimates(home_rows.collect(), sale_rows.collect())


def test_outdated_details(spark, base):
    def label(text):
        return (text or "").strip().upper() or None

    stored = {r.global_id: r for r in mart.build_listings_mart(spark, base).collect()}
    expected = {}
    for s in search.ingest_search_results(spark, base).collect():
        m = stored.get(s.global_id)
        if m is None or not s.is_active or s.last_seen_at <= m.ingested_at:
            continue
        pairs = {"bedrooms": (s.bedrooms, m.bedrooms), "energy_label": (label(s.energy_label), label(m.energy_label)),
                 "living_area": (s.living_area, m.living_area), "price": (s.price, m.current_price), "rooms": (s.rooms, m.rooms)}
        changed = [k for k, (seen, known) in pairs.items() if seen is not None and seen != known]
        if changed:
            expected[s.global_id] = (changed, m.current_price, s.price, m.ingested_at, s.last_seen_at)
    found = worklists.outdated_details_worklist(spark, base).collect()
    assert {r.global_id: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)


def test_alert_head_start(spark, base):
    scores, seen, fetched, gone = defaultdict(list), defaultdict(list), set(), defaultdict(list)
    for r in {r.score_id: r for r in spark.read.parquet(f"{base}/predictions.parquet").collect()}.values():
        if None not in (r.global_id, r.predicted_elo, r.run_id) and r.predicted_elo >= 1600:
            scores[r.global_id].append(r.scored_at)
    for r in spark.read.parquet(f"{base}/listing_records.parquet").select("global_id", "fetched_at", "error", "property_details.status").collect():
        if r.error is None and r.global_id is not None:
            fetched.add(r.global_id)
            if r.status not in (None, "available"):
                gone[r.global_id].append(r.fetched_at)
    for r in search.search_hit_frequency(spark, base).collect():
        seen[r.global_id].append(r.first_seen)

    def hours(a, b):
        return pytest.approx((b - a).total_seconds() / 3600) if a and b else None

    expected = {}
    for key in scores.keys() & fetched:
        at, first, last = (min(rows[key], default=None) for rows in (scores, seen, gone))
        expected[key] = (at, first, last, hours(first, at), hours(at, last))
    assert {r[0]: tuple(r)[1:] for r in predictions.alert_head_start(spark, base).collect()} == expected != {}


def test_alert_thresholds(spark, base):
    ratings = {r.global_id: r for r in spark.read.parquet(f"{base}/ratings.parquet").collect()}
    joined = [(p.predicted_elo, ratings[p.global_id].elo_rating >= 1600) for p in predictions.upsert_predictions(spark, base).collect()
              if p.global_id in ratings and ratings[p.global_id].comparison_count >= 5 and not math.isnan(ratings[p.global_id].elo_rating)]
    deserving = sum(good for _, good in joined)
    expected = {}
    for threshold in {elo for elo, _ in joined}:
        hit = [good for elo, good in joined if elo >= threshold]
        expected[threshold] = (len(hit), sum(hit), sum(hit) / len(hit), sum(hit) / deserving if deserving else None)
    assert {r[0]: tuple(r)[1:] for r in predictions.alert_threshold_curve(spark, base).collect()} == expected != {}
