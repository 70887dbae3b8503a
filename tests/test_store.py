"""Tables of the store: defaults, whole replacement and constraints."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from estatelake.sources.store import ConstraintViolation, Store

AT = dt.datetime(2025, 3, 1)
PREDICTIONS = "global_id string, predicted_elo double, run_id string, scored_at timestamp, score_id bigint"


@pytest.fixture
def store(spark):
    return Store(spark, f"store_{uuid.uuid4().hex[:8]}")


def test_a_failed_check_changes_nothing(spark, store):
    good = spark.createDataFrame([("a", 1500.0, "r", AT, 1)], PREDICTIONS)
    store.replace("predictions", good)
    for rows, broken in [([(None, 1.0, "r", AT, 1), (None, 2.0, "r", AT, 1), ("b", 1.0, "r", AT, 1)], {"not_null_global_id": 2}),
                         ([("a", 1.0, "r", AT, 1), ("a", 2.0, "r", AT, 1)], {"unique_global_id": 1}),
                         ([("a", -1.0, "r", AT, 1), ("b", None, "r", AT, 1)], {"not_null_predicted_elo": 1, "positive": 1})]:
        with pytest.raises(ConstraintViolation) as failure:
            store.replace("predictions", spark.createDataFrame(rows, PREDICTIONS), {"positive": "predicted_elo > 0"})
        assert failure.value.broken == broken
    assert [tuple(r) for r in store.read("predictions").collect()] == [("a", 1500.0, "r", AT, 1)]


def test_a_state_can_be_made_from_the_one_before(spark, store):
    assert store.read("notified").count() == 0
    store.append("notified", spark.createDataFrame([("a", AT)], "global_id string, notified_at timestamp"))
    before = store.read("notified")
    store.replace("notified", before.selectExpr("concat(global_id, 'b') AS global_id", "notified_at"))
    assert [r.global_id for r in before.collect()] == ["a"]
    assert [r.global_id for r in store.read("notified").collect()] == ["ab"]
    store.replace("notified", before.limit(0))
    assert store.read("notified").count() == 0


def test_omitted_columns_get_their_defaults(spark, store):
    store.append("search_results", spark.createDataFrame([("a", "Home")], "global_id string, title string"))
    row = store.read("search_results").first()
    assert (row.global_id, row.title, row.city, row.is_active) == ("a", "Home", None, True)
