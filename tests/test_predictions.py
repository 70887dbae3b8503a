"""Recorded runs, the predictions table, and the job that trains, scores and alerts."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest

from estatelake.plans import predictions
from estatelake.plans.alerts import DeliveryFailed
from estatelake.plans.mart import build_listings_mart
from estatelake.sources.store import Store

SCORE = "score_id bigint, global_id string, predicted_elo double, run_id string, scored_at timestamp"


@pytest.fixture
def store(spark):
    return Store(spark, f"scores_{uuid.uuid4().hex[:8]}")


def table(store, name, *columns):
    return sorted(tuple(r) for r in store.read(name).select(*columns).collect())


def test_scores_in_any_order_and_again(spark, store):
    at = [dt.datetime(2025, 3, day) for day in range(1, 5)]
    batches = [[(1, "a", 1500.0, "r", at[0]), (2, "b", 1400.0, "r", at[0])],
               [(5, "a", 1510.0, "s", at[2]), (6, "a", 1520.0, "s", at[2]), (7, "b", float("nan"), "s", at[3])],
               [(3, "a", 1490.0, "r", at[1]), (4, None, 1.0, "r", at[1]), (8, "b", 1.0, None, at[3])]]
    for batch in [*batches, *reversed(batches)]:
        predictions.upsert_scores(store, spark.createDataFrame(batch, SCORE))
        if len(batch) == 3 and batch[0][0] == 3:
            assert table(store, "predictions", "global_id", "predicted_elo", "run_id") == [
                ("a", 1520.0, "s"), ("b", 1400.0, "r")]
    assert table(store, "predictions", "global_id", "score_id") == [("a", 6), ("b", 2)]
    assert table(store, "rejected_predictions", "score_id", "broken") == [
        (4, "not_null_global_id"), (7, "number_predicted_elo"), (8, "not_null_run_id")]
