"""Search parsing and paging, and the quality checks, on small tables with known faults.

All bodies and listings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from estatelake.plans import quality, search, worklists
from estatelake.sources.tables import RAW_SCHEMAS

T0 = dt.datetime(2025, 3, 1, 12)


def body(*ids, **more) -> str:
    return json.dumps({"hits": {"hits": [{"_id": str(i), "_source": {"id": i, **more}} for i in ids]}})


def table(spark, folder, name, rows) -> None:
    spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture
def pages(spark, tmp_path):
    folder = str(tmp_path)
    def write(*rows):
        table(spark, folder, "search_pages", [
            (i, "s", T0, page, T0 + dt.timedelta(minutes=i), status, text) for i, (page, status, text) in enumerate(rows)])
        table(spark, folder, "saved_searches", [("s", *[None] * 14, 5)])
        return folder
    return write


def test_a_field_of_another_type_does_not_reject_the_page(spark, pages):
    folder = pages((0, 200, body(1, number_of_rooms="three", energy_label="B")), (1, 200, '{"hits": {'),
                   (2, 500, body(2)))
    rows = search.parse_search_hits(spark, folder).collect()
    assert [(r.response_id, r.listing_id, r.rooms, r.energy_label) for r in rows] == [(0, 1, None, "B")]


def test_pages_stop_at_a_gap_and_count_once(spark, pages):
    folder = pages((0, 200, body(1, 2)), (1, 200, body(3)), (1, 200, body(4)), (3, 200, body(5)))
    rows = search.paged_search_hits(spark, folder).orderBy("page", "pos").collect()
    assert [(r.page, r.pos, r.global_id) for r in rows] == [(0, 0, "1"), (0, 1, "2"), (1, 0, "4")]


def test_uniqueness_counts_repeated_values(spark, sf001):
    found = {(r.table_name, r.check_name): r.failures for r in quality.run_quality_checks(spark, sf001).collect()}
    details = spark.read.parquet(os.path.join(sf001, "listing_records.parquet")).where(
        "error IS NULL AND global_id IS NOT NULL AND requested_id <> ''")
    several = details.groupBy("global_id").agg({"property_details.status": "count"}).count()
    assert 0 < found["staged_listings", "unique_global_id"] <= several
    assert found["search_results", "unique_global_id"] == found["listings_mart", "unique_global_id"] == 0
    assert ("search_results", "not_null_title") in found


def test_history_worklist_reads_no_description(spark, sf001):
    plan = worklists.history_worklist(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "to_json" not in plan and "structstojson" not in plan.lower()
