"""The value index against a least-squares fit with one level for every home and year."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from estatelake.plans import details, history, valuations


def expected_index(rows: dict) -> dict:
    """``(year, homes, index)`` from ``{(home, year): value}``."""
    homes, years = (sorted({key[i] for key in rows}) for i in (0, 1))
    design = np.zeros((len(rows), len(homes) + len(years)))
    for n, (home, year) in enumerate(rows):
        design[n, homes.index(home)] = design[n, len(homes) + years.index(year)] = 1
    level = np.linalg.lstsq(design, np.log(list(rows.values())), rcond=None)[0][len(homes):]
    linked = {years[-1]}
    for _ in years:
        near = {home for home, year in rows if year in linked}
        linked |= {year for home, year in rows if home in near}
    return {year: (sum(y == year for _, y in rows), pytest.approx(100 * np.exp(level[i] - level[-1])) if year in linked else None)
            for i, year in enumerate(years)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_index_of_all_cities(spark, request, folder):
    base = request.getfixturevalue(folder)
    times = {r.fetch_id: r.fetched_at for r in spark.read.parquet(f"{base}/listing_records.parquet").select("fetch_id", "fetched_at").collect()}
    city = {r.global_id: (r.city or "").strip().upper() for r in
            sorted(details.flatten_listing(spark, base).collect(), key=lambda r: (times[r.fetch_id], r.fetch_id))}
    values = defaultdict(dict)
    for r in sorted((r for r in history.price_history_timeline(spark, base).collect()
                     if r.status == "woz" and (r.price or 0) > 0 and r.event_date), key=lambda r: (r.event_date, r.price)):
        values[r.global_id][r.event_date.year] = r.price
    cities = defaultdict(dict)
    for home, years in values.items():
        if len(years) > 1 and city.get(home):
            cities[city[home]].update({(home, year): value for year, value in years.items()})
    expected = {(name, year): row for name, rows in cities.items() for year, row in expected_index(rows).items()}
    found = {(r.city, r.year): (r.homes, r.value_index) for r in valuations.valuation_index_by_city(spark, base).collect()}
    assert found == expected != {}


def test_years_without_a_link_have_no_index():
    # made-up homes: two were valued in 2001 and 2002, another in 2005 and 2006
    rows = {("a", 2001): 100, ("a", 2002): 110, ("b", 2001): 300, ("b", 2002): 360, ("c", 2005): 200, ("c", 2006): 250}
    pairs = defaultdict(lambda: [0, 0.0, 0.0])
    for (home, year), value in rows.items():
        own = {y: np.log(v) for (h, y), v in rows.items() if h == home}
        for other in own:
            cell = pairs[year, other]
            cell[0] += 1
            cell[1] += 1 / len(own)
            cell[2] += (np.log(value) - np.mean(list(own.values()))) * (year == other)
    frame = pd.DataFrame([("X", *key, *cell) for key, cell in pairs.items()],
                         columns=["city", "year", "other_year", "homes", "shared", "excess"])
    found = valuations.year_levels(frame)
    assert found["value_index"].isna().tolist() == [True, True, False, False]
    assert found["value_index"].tolist()[2:] == [pytest.approx(80), pytest.approx(100)]
