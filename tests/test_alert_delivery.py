"""Ordered alert delivery: payloads go out in batch order, the ledger gains exactly the cards of
the payloads that were sent, and a listing already alerted keeps its first time."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from estatelake.plans.alerts import DeliveryFailed, deliver

EARLIER = dt.datetime(2024, 5, 1, 8, 0)
NOW = dt.datetime(2024, 6, 1, 12, 0)


def _payloads(spark):
    # Made-up payload texts and listing ids; batches arrive out of order on purpose.
    rows = [(2, ["c1", "c2"], "third"), (0, ["a1", "a2", "old"], "first"), (1, ["b1"], "second"),
            (3, ["d1"], "fourth")]
    return spark.createDataFrame(rows, "batch int, cards array<string>, payload_json string")


def _ledger(spark):
    return spark.createDataFrame([("old", EARLIER), ("kept", EARLIER)],
                                 "global_id string, notified_at timestamp")


def _as_dict(df):
    return {r["global_id"]: r["notified_at"] for r in df.collect()}


def test_all_payloads_sent_in_order(spark):
    sent = []
    ledger = deliver(_payloads(spark), _ledger(spark), sent.append, NOW)
    assert sent == ["first", "second", "third", "fourth"]
    got = _as_dict(ledger)
    assert got == {"old": EARLIER, "kept": EARLIER, "a1": NOW, "a2": NOW, "b1": NOW,
                   "c1": NOW, "c2": NOW, "d1": NOW}


def test_failed_send_keeps_the_ledger_of_sent_batches(spark):
    sent = []

    def send(payload):
        if payload == "third":
            raise OSError("receiver unavailable")
        sent.append(payload)

    with pytest.raises(DeliveryFailed) as failure:
        deliver(_payloads(spark), _ledger(spark), send, NOW)
    assert sent == ["first", "second"]
    assert _as_dict(failure.value.ledger) == {"old": EARLIER, "kept": EARLIER, "a1": NOW,
                                              "a2": NOW, "b1": NOW}


def test_first_send_failing_adds_nothing(spark):
    def send(payload):
        raise OSError("receiver unavailable")

    with pytest.raises(DeliveryFailed) as failure:
        deliver(_payloads(spark), _ledger(spark), send, NOW)
    assert _as_dict(failure.value.ledger) == {"old": EARLIER, "kept": EARLIER}


def test_a_stream_goes_on_after_the_last_payload_sent(spark, sf001, tmp_path):
    from estatelake.plans.mart import build_listings_mart
    from estatelake.plans.search import ingest_search_results
    from estatelake.streaming.jobs import alert_once_stream

    mart = build_listings_mart(spark, sf001)
    scores = mart.selectExpr("global_id", "1700.0D AS predicted_elo")
    scores.write.parquet(str(tmp_path / "scores"))
    stream = spark.readStream.schema(scores.schema).parquet(str(tmp_path / "scores"))
    sent, state = [], str(tmp_path / "state")

    def send(payload):
        if len(sent) == 2 and not broken:
            broken.append(payload)
            raise OSError("receiver unavailable")
        sent.extend(embed["url"] for embed in json.loads(payload)["embeds"][:1])

    broken = []
    with pytest.raises(Exception, match="receiver unavailable"):
        alert_once_stream(stream, mart, ingest_search_results(spark, sf001), state, send)
    alerted = alert_once_stream(stream, mart, ingest_search_results(spark, sf001), state, send)
    assert alerted.count() == mart.count() > 20
    assert len(sent) == -(-mart.count() // 10) == len(set(sent))
