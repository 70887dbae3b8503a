"""Daily builds of the mart against a plain loop over the days, and publishing behind checks."""

from __future__ import annotations

import datetime as dt
import uuid

import duckdb
import pytest

from estatelake.plans.builds import mart_build_replay, publish
from estatelake.plans.history import LATEST_ASKING_DUCKDB, LATEST_SOLD_DUCKDB
from estatelake.sources.store import Store

# the mart's source at the end of a day, as far as the builds look at it
SOURCE = f"""
SELECT d.global_id, d.fetched_at, city IS NOT NULL AND offering_type IS NOT NULL AND status IS NOT NULL AS good,
       latest_asking_price, latest_asking_date, sold_price, sold_date
FROM (SELECT global_id, fetched_at, address.city AS city, offering_type, property_details.status AS status
      FROM records WHERE error IS NULL AND global_id IS NOT NULL AND requested_id <> ''
      QUALIFY row_number() OVER (PARTITION BY global_id
                                 ORDER BY fetched_at DESC, property_details.status NULLS LAST, fetch_id DESC) = 1) d
LEFT JOIN ({LATEST_ASKING_DUCKDB}) a ON a.global_id = d.global_id
LEFT JOIN ({LATEST_SOLD_DUCKDB}) s ON s.global_id = d.global_id
"""


def plain_builds(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("listing_records", "price_events"):
        con.execute(f"CREATE TABLE all_{name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    days = [r[0] for r in con.execute("""
        SELECT DISTINCT CAST(fetched_at AS DATE) AS day FROM (
          SELECT fetched_at FROM all_listing_records UNION ALL SELECT fetched_at FROM all_price_events) ORDER BY day""").fetchall()]
    mart, report = {}, []
    for day in days:
        end = day + dt.timedelta(days=1)
        con.execute(f"CREATE OR REPLACE TABLE records AS SELECT * FROM all_listing_records WHERE fetched_at < DATE '{end}'")
        con.execute(f"CREATE OR REPLACE TABLE price_events AS SELECT * FROM all_price_events WHERE fetched_at < DATE '{end}'")
        source = {g: row for g, *row in con.execute(SOURCE).fetchall()}
        mark = max((row[0] for row in mart.values()), default=None)
        taken = {g: row for g, row in source.items() if mark is None or row[0] > mark}
        good = {g: row for g, row in taken.items() if row[1]}
        mart |= good
        report.append((day, len(taken), len(taken) - len(good), len(mart), sum(row[4] is not None for row in mart.values()),
                       sum((row[2], row[4]) != (source[g][2], source[g][4]) for g, row in mart.items())))
    return report, mart


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_builds_match_a_loop_over_the_days(spark, request, folder):
    base = request.getfixturevalue(folder)
    store = Store(spark, f"builds_{uuid.uuid4().hex[:8]}")
    report, mart = plain_builds(base)
    found = mart_build_replay(spark, base, store).orderBy("day").collect()
    assert [tuple(r) for r in found] == report
    rows = store.read("listings_mart").collect()
    assert {r.global_id: (r.latest_asking_price, r.latest_asking_date, r.sold_price, r.sold_date) for r in rows} == {
        g: tuple(row[2:]) for g, row in mart.items()}
    checks = store.read("check_results")
    assert checks.count() == 3 * len(report)
    assert checks.agg({"failures": "sum"}).first()[0] == store.read("rejected_listings").count()
    assert store.read("sample_listings").count() == min(100, len(mart))


def test_a_failed_check_holds_back_what_is_made_from_the_table(spark):
    store = Store(spark, f"builds_{uuid.uuid4().hex[:8]}")
    rows = {"good": ["a", "b"], "bad": ["a", None]}

    def build(history, mart):
        def table(name, ids):
            schema = store.read(name).schema
            return spark.createDataFrame([(i, *[None] * (len(schema) - 1)) for i in rows[ids]], schema)
        return publish(store, {"price_history": lambda: table("price_history", history),
                               "listings_mart": lambda: table("listings_mart", mart),
                               "sample_listings": lambda: store.read("listings_mart").select("global_id")},
                       {"listings_mart": ["price_history"], "sample_listings": ["listings_mart"]},
                       {"listings_mart": {"no_city": "city IS NULL"}})

    assert build("good", "bad") == {"listings_mart": ["listings_mart"], "sample_listings": ["listings_mart"]}
    assert [store.read(t).count() for t in ("price_history", "listings_mart", "sample_listings")] == [2, 0, 0]
    assert build("bad", "good") == {t: ["price_history"] for t in ("price_history", "listings_mart", "sample_listings")}
    assert build("good", "good") == {}
    assert [store.read(t).count() for t in ("price_history", "listings_mart", "sample_listings")] == [2, 2, 2]
    failed = store.read("check_results").where("status = 'fail'").collect()
    assert sorted((r.check_id, r.failures) for r in failed) == [
        ("listings_mart.not_null_global_id", 1), ("price_history.not_null_global_id", 1)]
