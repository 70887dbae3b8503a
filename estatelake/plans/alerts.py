"""Alerts for well-rated listings: candidate selection, card rendering, batched delivery and
the ledger that keeps every listing from being alerted twice.

Candidates are the predictions that are not yet in the ledger and either reach the rating
threshold or lie in a watched city.  Cards are rendered as JSON inside Spark; payloads of ten
cards are formed by a shuffle on the payload number, so no step gathers all candidates in one
place.  Only the delivery itself runs on the Spark driver, one payload at a time in rank order,
because a webhook is called serially and in order.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.request
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.operators.mutations import insert_if_absent
from estatelake.operators.ranking import global_row_number
from estatelake.operators.stats import materialize

# Display constants of the cards: sender name, colour (green), payload size and footer label.
USERNAME = "ELO Scout"
CARD_COLOUR = 0x00B894
CARDS_PER_PAYLOAD = 10
FOOTER_LABEL = "Listings"
SEND_TIMEOUT_S = 15
MIN_ELO = 1600.0

CANDIDATE_COLUMNS = ["global_id", "predicted_elo", "title", "city", "postcode", "current_price",
                     "living_area", "price_per_sqm", "energy_label", "broker_name", "rank"]


def _view(df: DataFrame, label: str) -> str:
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(name)
    return name


def _in_list(values: Sequence[str]) -> str:
    quoted = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
    return f"IN ({quoted})" if values else "IN (NULL)"


def candidate_rows(predictions: DataFrame, mart: DataFrame, search: DataFrame,
                   notified: DataFrame, min_elo: float = MIN_ELO,
                   cities: Sequence[str] = ()) -> DataFrame:
    """Predicted listings of the mart that are not in the ledger and reach ``min_elo`` or lie in
    one of ``cities`` (exact text), with every field a card shows and their 1-based rank
    (rating descending, ties by id).  The search row gives the broker name."""
    spark = predictions.sparkSession
    p, m, s, n = (_view(predictions, "alert_predictions"), _view(mart, "alert_mart"),
                  _view(search, "alert_search"), _view(notified, "alert_ledger"))
    rows = spark.sql(f"""
          SELECT p.global_id, p.predicted_elo, m.title, m.city, m.postcode, m.neighbourhood,
                 m.url, m.current_price, m.living_area, m.plot_area, m.bedrooms, m.rooms,
                 m.energy_label, m.price_per_sqm, m.object_type, m.house_type,
                 m.construction_year, m.offering_type, s.broker_name
          FROM {p} p
          JOIN {m} m ON p.global_id = m.global_id
          LEFT JOIN (SELECT global_id, max_by(broker_name, last_seen_at) AS broker_name
                     FROM {s} GROUP BY global_id) s ON p.global_id = s.global_id
          LEFT ANTI JOIN {n} n ON p.global_id = n.global_id
          WHERE p.predicted_elo >= {float(min_elo)} OR m.city {_in_list(list(cities))}""")
    # Ranked without a single-task window: range partitions number locally plus an offset.
    return global_row_number(rows, ["-predicted_elo", "global_id"], "rank")


def alert_candidates(predictions: DataFrame, mart: DataFrame, search: DataFrame,
                     notified: DataFrame, min_elo: float = MIN_ELO,
                     cities: Sequence[str] = ()) -> DataFrame:
    """The candidate list in the columns the alert report shows."""
    return candidate_rows(predictions, mart, search, notified, min_elo, cities).select(
        *CANDIDATE_COLUMNS)


def _text(col: str) -> str:
    """SQL test that a text field is present and not empty."""
    return f"({col} IS NOT NULL AND {col} <> '')"


def _euro(col: str) -> str:
    return f"CASE WHEN coalesce({col}, 0) = 0 THEN '–' ELSE concat('€', format_number({col}, 0)) END"


CARD_SQL = """
SELECT rank, global_id, CAST((rank - 1) DIV {size} AS INT) AS batch,
  named_struct(
    'title', coalesce(nullif(title, ''), global_id),
    'url', url,
    'description', concat_ws(char(10),
        concat('📍 **', coalesce(nullif(concat_ws(', ',
            CASE WHEN {postcode} THEN postcode END, CASE WHEN {city} THEN city END,
            CASE WHEN {neighbourhood} THEN neighbourhood END), ''), '–'), '**'),
        CASE WHEN {object_type} OR {house_type} THEN concat('🏠 ', concat_ws(' · ',
            CASE WHEN {object_type} THEN object_type END, CASE WHEN {house_type} THEN house_type END),
            CASE WHEN {construction_year} THEN concat(' (', construction_year, ')') ELSE '' END) END,
        CASE WHEN {broker_name} THEN concat('🏢 ', broker_name) END),
    'color', {colour},
    'fields', filter(array(
        named_struct('name', '💰 Price', 'value', {price}, 'inline', true),
        named_struct('name', '⭐ ELO Score', 'value', CAST(CAST(bround(predicted_elo, 0) AS BIGINT) AS STRING),
                     'inline', true),
        named_struct('name', '📐 Living area', 'value',
                     CASE WHEN coalesce(living_area, 0) = 0 THEN '–'
                          ELSE concat(CAST(living_area AS STRING), ' m²') END, 'inline', true),
        CASE WHEN coalesce(price_per_sqm, 0) <> 0 THEN
             named_struct('name', '€/m²', 'value', {sqm}, 'inline', true) END,
        named_struct('name', '🛏️ Rooms', 'value',
                     concat(CASE WHEN coalesce(bedrooms, 0) = 0 THEN '–' ELSE CAST(bedrooms AS STRING) END,
                            ' bed / ',
                            CASE WHEN coalesce(rooms, 0) = 0 THEN '–' ELSE CAST(rooms AS STRING) END,
                            ' total'), 'inline', true),
        CASE WHEN {energy_label} THEN named_struct('name', '⚡ Energy', 'value', energy_label,
                                                   'inline', true) END), f -> f IS NOT NULL),
    'footer', named_struct('text', CASE WHEN {offering_type}
                                        THEN concat('{footer} · ', offering_type) ELSE '{footer}' END)
  ) AS card
FROM {candidates}
"""

PAYLOAD_SQL = """
SELECT b.batch, '{username}' AS username,
       CASE WHEN b.batch = 0 THEN concat('**', CAST(b.n AS STRING),
                                          ' listing(s) scored above ELO {threshold}**') END AS content,
       transform(b.cards, c -> c.global_id) AS cards,
       to_json(named_struct('username', '{username}',
                            'content', CASE WHEN b.batch = 0 THEN concat('**', CAST(b.n AS STRING),
                                          ' listing(s) scored above ELO {threshold}**') END,
                            'embeds', transform(b.cards, c -> c.card)),
               map('ignoreNullFields', 'false')) AS payload_json
FROM (
  SELECT batch, count(*) AS n,
         array_sort(collect_list(named_struct('rank', rank, 'global_id', global_id, 'card', card))) AS cards
  FROM ({cards}) GROUP BY batch) b
"""


def render_payloads(candidates: DataFrame, min_elo: float = MIN_ELO,
                    size: int = CARDS_PER_PAYLOAD) -> DataFrame:
    """One row per payload of ``size`` cards in rank order: batch number, sender, the headline
    (first payload only), the ids on its cards and the payload as JSON text."""
    spark = candidates.sparkSession
    src = _view(candidates, "alert_rows")
    fields = {c: _text(c) for c in ("postcode", "city", "neighbourhood", "object_type",
                                    "house_type", "construction_year", "broker_name",
                                    "energy_label", "offering_type")}
    cards = CARD_SQL.format(size=int(size), colour=CARD_COLOUR, footer=FOOTER_LABEL,
                            price=_euro("current_price"), sqm=_euro("price_per_sqm"),
                            candidates=src, **fields)
    return spark.sql(PAYLOAD_SQL.format(cards=cards, username=USERNAME,
                                        threshold=f"{float(min_elo):.0f}"))


def post_json(url: str, payload: str, timeout: float = SEND_TIMEOUT_S) -> None:
    """POST one JSON payload; a non-2xx answer or a timeout raises."""
    request = urllib.request.Request(url, data=payload.encode("utf-8"),
                                     headers={"Content-Type": "application/json"}, method="POST")
    with urllib.request.urlopen(request, timeout=timeout) as response:
        if not 200 <= response.status < 300:
            raise RuntimeError(f"webhook answered {response.status}")


class DeliveryFailed(RuntimeError):
    """A payload could not be sent; ``ledger`` holds the listings of the payloads sent before."""

    def __init__(self, message: str, ledger: DataFrame):
        super().__init__(message)
        self.ledger = ledger


def deliver(payloads: DataFrame, notified: DataFrame, send: Callable[[str], None],
            now: dt.datetime) -> DataFrame:
    """Send the payloads in batch order and return the ledger with every sent listing added
    (a listing already present keeps its first time).

    The payloads are written once to the shared folder; they are then pulled one at a time in
    batch order (a webhook takes them in sequence) and the driver keeps only the number of the
    last batch sent.  The ledger rows are the cards of the sent batches, taken by Spark from
    the written payloads.  When a send fails, the ledger of the batches already sent is
    attached to the raised ``DeliveryFailed`` so it can be written before the job fails.
    """
    written = materialize(payloads.select("batch", "cards", "payload_json"), "alert-payloads")
    last_sent: int | None = None

    def ledger() -> DataFrame:
        sent = written.where(F.lit(last_sent is not None)
                             & (F.col("batch") <= F.lit(last_sent if last_sent is not None else -1)))
        batch = sent.select(F.explode("cards").alias("global_id"),
                            F.lit(now).cast("timestamp").alias("notified_at"))
        return insert_if_absent(notified, batch, ["global_id"])

    for row in written.orderBy("batch").toLocalIterator():
        try:
            send(row["payload_json"])
        except Exception as exc:
            raise DeliveryFailed(f"payload {row['batch']} failed: {exc}", ledger()) from exc
        last_sent = row["batch"]
    return ledger()


def webhook_sender(url: str, timeout: float = SEND_TIMEOUT_S) -> Callable[[str], None]:
    """A sender that posts each payload to ``url``."""
    return lambda payload: post_json(url, payload, timeout)


def payload_summary(payloads: DataFrame) -> dict:
    """Counts of a delivery: payloads and cards."""
    row = payloads.selectExpr("count(*) AS payloads", "coalesce(sum(size(cards)), 0) AS cards").first()
    return json.loads(json.dumps(row.asDict()))
