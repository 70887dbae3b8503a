"""Predicted ratings: the predictions table, scoring with the best recorded model, and the job that
trains, scores and alerts.

The predictions table keeps the latest score of every listing.  Scores that break its constraints are
set aside with the reason and never replace an earlier one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators.stats import materialize, ordered_cumsum
from estatelake.plans import alerts, model
from estatelake.plans.details import successful_fetches_sql
from estatelake.plans.mart import build_listings_mart
from estatelake.plans.search import KEYED_HITS
from estatelake.sources.catalog import Catalog, ts_literal
from estatelake.sources.store import Store, store_of

# Every stored score once, with the constraint that it breaks (NULL: none).
CHECKED_SQL = """
SELECT *, CASE WHEN global_id IS NULL THEN 'not_null_global_id'
               WHEN predicted_elo IS NULL THEN 'not_null_predicted_elo'
               WHEN isnan(predicted_elo) THEN 'number_predicted_elo'
               WHEN run_id IS NULL THEN 'not_null_run_id' END AS broken
FROM (SELECT score_id, any_value(global_id) AS global_id, any_value(predicted_elo) AS predicted_elo,
             any_value(run_id) AS run_id, any_value(scored_at) AS scored_at
      FROM {rows} WHERE score_id IS NOT NULL GROUP BY score_id
      UNION ALL
      SELECT score_id, global_id, predicted_elo, run_id, scored_at FROM {rows} WHERE score_id IS NULL)
"""

LATEST_SQL = """
SELECT global_id, w.* FROM (
  SELECT global_id, max_by(struct(predicted_elo, run_id, scored_at, score_id),
                           struct(scored_at, score_id, run_id, predicted_elo)) AS w
  FROM {rows} GROUP BY global_id)
"""

BATCHES_SQL = """
WITH accepted AS (SELECT * FROM ({checked}) WHERE broken IS NULL),
listings AS (SELECT scored_at, run_id, global_id, min(scored_at) OVER (PARTITION BY global_id) AS first_at
             FROM (SELECT DISTINCT scored_at, run_id, global_id FROM accepted)),
counts AS (SELECT scored_at, run_id, count(*) AS scored, count_if(scored_at = first_at) AS first_scored
           FROM listings GROUP BY scored_at, run_id),
moments AS (SELECT scored_at, run_id, avg(predicted_elo) AS elo_mean, stddev_samp(predicted_elo) AS elo_std
            FROM accepted GROUP BY scored_at, run_id)
SELECT c.scored_at, c.run_id, scored, first_scored, elo_mean, elo_std
FROM counts c JOIN moments m ON c.scored_at <=> m.scored_at AND c.run_id = m.run_id
"""

# The same results in DuckDB SQL over the raw table, for tests.
ACCEPTED_DUCKDB = """
WITH accepted AS (
  SELECT * FROM (SELECT * FROM predictions QUALIFY row_number() OVER (PARTITION BY score_id) = 1)
  WHERE global_id IS NOT NULL AND predicted_elo IS NOT NULL AND NOT isnan(predicted_elo) AND run_id IS NOT NULL)
"""

LATEST_PREDICTIONS_DUCKDB = ACCEPTED_DUCKDB + """
SELECT global_id, predicted_elo, run_id, scored_at FROM accepted
QUALIFY row_number() OVER (PARTITION BY global_id ORDER BY scored_at DESC, score_id DESC) = 1
"""

SCORING_BATCHES_DUCKDB = ACCEPTED_DUCKDB + """
SELECT scored_at, run_id, count(DISTINCT global_id) AS scored,
       count(DISTINCT CASE WHEN NOT EXISTS (SELECT 1 FROM accepted e WHERE e.global_id = a.global_id
                                            AND e.scored_at < a.scored_at) THEN global_id END) AS first_scored,
       avg(predicted_elo) AS elo_mean, stddev_samp(predicted_elo) AS elo_std
FROM accepted a GROUP BY scored_at, run_id
"""


def _view(df: DataFrame) -> str:
    name = f"scores_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(name)
    return name


def upsert_scores(store: Store, scores: DataFrame) -> DataFrame:
    """Upsert scores (``score_id, global_id, predicted_elo, run_id, scored_at``) into the predictions
    table and return it.  The latest score of a listing wins, of those the greatest id, whatever the
    order of batches; the same batch again changes nothing.  Rejected rows go to their own table."""
    spark = store.spark
    checked = materialize(spark.sql(CHECKED_SQL.format(rows=_view(scores))), "checked-scores")
    known = store.read("predictions")
    rows = known.unionByName(checked.where("broken IS NULL").select(*known.columns))
    rejected = store.read("rejected_predictions")
    store.replace("rejected_predictions", rejected.unionByName(
        checked.where("broken IS NOT NULL").select(*rejected.columns)).distinct())
    return store.replace("predictions", spark.sql(LATEST_SQL.format(rows=_view(rows))))


def upsert_predictions(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """The predictions table after all stored scores: the latest accepted one of each listing.
    Starts from an empty table unless a ``store`` is given."""
    table = upsert_scores(store or _new_store(spark), Catalog(spark, base).table("predictions"))
    return table.select("global_id", "predicted_elo", "run_id", "scored_at")


def _new_store(spark: SparkSession) -> Store:
    return Store(spark, f"estate_{uuid.uuid4().hex[:12]}")


def batch_summary(scores: DataFrame) -> DataFrame:
    """Per scoring batch: listings scored, those scored for the first time, mean and spread."""
    return scores.sparkSession.sql(BATCHES_SQL.format(checked=CHECKED_SQL.format(rows=_view(scores))))


def scoring_batch_summary(spark: SparkSession, base: str) -> DataFrame:
    """The summary of all stored scoring batches."""
    return batch_summary(Catalog(spark, base).table("predictions"))


# Model inputs whose change makes a score out of date, as they are compared.
RESCORED_FIELDS = {"bedrooms": "bedrooms", "construction_year": "construction_year",
                   "energy_label": "upper(regexp_replace(energy_label, '(?U)^\\\\s+|\\\\s+$', ''))",
                   "living_area": "living_area", "price": "price", "rooms": "rooms"}


def rescore_worklist(spark: SparkSession, base: str) -> DataFrame:
    """Predictions whose listing changed since it was scored, with the names of the changed inputs.

    The last fetch of a listing is compared with its last one at the time of the score; predictions
    without such a fetch are left out.
    """
    cat = Catalog(spark, base)
    inputs = ", ".join(f"'{name}', {sql}" for name, sql in RESCORED_FIELDS.items())
    changed = ", ".join(f"CASE WHEN NOT (seen.{name} <=> last.{name}) THEN '{name}' END" for name in RESCORED_FIELDS)
    return cat.sql(f"""
        SELECT global_id, p.*, changed FROM (
          SELECT global_id, p, array_compact(array({changed})) AS changed FROM (
            SELECT p.global_id, any_value(struct(predicted_elo, run_id, scored_at)) AS p,
                   max_by(inputs, place) AS last, max_by(inputs, place) FILTER (WHERE place.fetched_at <= scored_at) AS seen
            FROM {_view(upsert_predictions(spark, base))} p
            JOIN (SELECT global_id, struct(fetched_at, fetch_id) AS place, named_struct({inputs}) AS inputs
                  FROM {successful_fetches_sql(cat)}) f ON p.global_id = f.global_id
            GROUP BY p.global_id)
          WHERE seen IS NOT NULL)
        WHERE size(changed) > 0""")


def score(listings: DataFrame, run, now: dt.datetime | None = None) -> DataFrame:
    """Scores of mart rows by the saved model of a recorded run, on the scale of the ratings.
    Missing numbers are filled with the medians of these rows."""
    from pyspark.ml import PipelineModel

    rows = model.feature_matrix(listings.select("global_id", *model.FEATURES), label=False)
    at = ts_literal(now or dt.datetime.now(dt.timezone.utc))
    return PipelineModel.load(run["model_uri"]).transform(rows).selectExpr(
        "global_id",
        f"{model.MODEL_PARAMS['rating_centre']} + {model.MODEL_PARAMS['rating_scale']} * prediction AS predicted_elo",
        f"'{run['run_id']}' AS run_id", f"{at} AS scored_at")


def score_new(store: Store, mart: DataFrame, run, now: dt.datetime | None = None) -> DataFrame:
    """Score the mart's listings that have no prediction, upsert the scores, log their summary and
    return them.  Nothing is written when there are none."""
    unscored = materialize(mart.select("global_id", *model.FEATURES)
                           .join(store.read("predictions").select("global_id"), "global_id", "left_anti"), "unscored")
    scores = materialize(score(unscored, run, now).withColumn("score_id", F.lit(None).cast("long")), "new-scores")
    if not scores.isEmpty():
        upsert_scores(store, scores)
        store.append("scoring_batches", batch_summary(scores))
    return scores.drop("score_id")


def score_unscored_listings(spark: SparkSession, base: str, predictions: DataFrame | None = None) -> DataFrame:
    """Score every mart listing without one of ``predictions`` (none by default) with the model of the
    best recorded run."""
    run = model.chosen_run(spark, base, store_of(spark, base))
    store = _new_store(spark)
    if predictions is not None:
        upsert_scores(store, predictions)
    return score_new(store, build_listings_mart(spark, base), run)


def prediction_score_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per week of the ranking app's rating update: listings with both a prediction and a
    rating, mean error and mean absolute error of the prediction."""
    return Catalog(spark, base).sql("""
        SELECT date_trunc('week', r.updated_at) AS week, count(*) AS listings,
               avg(p.predicted_elo - r.elo_rating) AS mean_error,
               avg(abs(p.predicted_elo - r.elo_rating)) AS mean_abs_error
        FROM {scores} p JOIN {ratings} r ON p.global_id = r.global_id
        GROUP BY date_trunc('week', r.updated_at)""", scores=_view(score_unscored_listings(spark, base)))


def train_score_alert(spark: SparkSession, base: str, send: Callable[[str], None], store: Store | None = None,
                      min_elo: float = alerts.MIN_ELO) -> DataFrame:
    """Train and record a model, score new listings with the best recorded one and alert on every
    listing that scores ``min_elo`` or more and was not alerted before.

    Returns the alerted listings: ``global_id, predicted_elo, run_id, rank, batch``.  All state is in
    the tables of ``store`` (by default a new one), so running again on them scores and alerts
    nothing new.  When a payload cannot be sent, the listings of those before are recorded first.
    """
    store = store or _new_store(spark)
    upsert_scores(store, Catalog(spark, base).table("predictions"))
    mart = store.replace("listings_mart", build_listings_mart(spark, base))
    model.record_run(store, model.train(spark, base))
    score_new(store, mart, model.chosen_run(spark, base, store))

    predictions, ledger = store.read("predictions"), store.read("notified")
    search = Catalog(spark, base).table("search_table")
    found = materialize(alerts.candidate_rows(predictions, mart, search, ledger, min_elo), "alerts")
    try:
        store.replace("notified", alerts.deliver(alerts.render_payloads(found, min_elo), ledger, send,
                                                 dt.datetime.now(dt.timezone.utc)))
    except alerts.DeliveryFailed as failure:
        store.replace("notified", failure.ledger)
        raise
    return (found.select("global_id", "rank").join(predictions, "global_id")
            .selectExpr("global_id", "predicted_elo", "run_id", "CAST(rank AS BIGINT) AS rank",
                        f"CAST((rank - 1) DIV {alerts.CARDS_PER_PAYLOAD} AS INT) AS batch"))


def alert_head_start(spark: SparkSession, base: str, min_elo: float = alerts.MIN_ELO) -> DataFrame:
    """How long after a home was first seen its score could raise an alert, and how long before the
    home was gone.  All accepted scores count, later ones that are lower included."""
    cat = Catalog(spark, base)
    return cat.sql(f"""
        SELECT a.global_id, alerted_at, first_seen_at, gone_at,
               (unix_micros(alerted_at) - unix_micros(first_seen_at)) / 3.6e9D AS wait_hours,
               (unix_micros(gone_at) - unix_micros(alerted_at)) / 3.6e9D AS head_start_hours
        FROM (SELECT global_id, min(scored_at) AS alerted_at
              FROM ({CHECKED_SQL.format(rows=cat.view("predictions"))})
              WHERE broken IS NULL AND predicted_elo >= {float(min_elo)} GROUP BY global_id) a
        JOIN (SELECT global_id, min(fetched_at) FILTER (WHERE status <> 'available') AS gone_at
              FROM {successful_fetches_sql(cat)} GROUP BY global_id) f ON a.global_id = f.global_id
        LEFT JOIN (SELECT global_id, min(fetched_at) AS first_seen_at
                   FROM {KEYED_HITS} GROUP BY global_id) h ON a.global_id = h.global_id""")


def alert_threshold_curve(spark: SparkSession, base: str, min_elo: float = alerts.MIN_ELO) -> DataFrame:
    """For every score as alert threshold: the alerts it gives, how many of them go to homes that people
    rate at ``min_elo`` or more, and what share of those homes is caught.

    Scores are counted first and summed in one global order over range partitions."""
    rated = Catalog(spark, base).sql(f"""
        SELECT -p.predicted_elo AS below, count(*) AS n, count_if(r.elo_rating >= {float(min_elo)}) AS good
        FROM {_view(upsert_predictions(spark, base))} p JOIN {{ratings}} r ON p.global_id = r.global_id
        WHERE r.comparison_count >= {model.MODEL_PARAMS['min_comparisons']} AND NOT isnan(r.elo_rating)
        GROUP BY -p.predicted_elo""")
    summed = ordered_cumsum(ordered_cumsum(rated, ["below"], "n", "alerts"), ["below"], "good", "deserved")
    curve = _view(materialize(summed, "threshold-curve"))
    return spark.sql(f"""
        SELECT -below AS threshold, alerts, deserved, deserved / alerts AS precision,
               try_divide(deserved, (SELECT max(deserved) FROM {curve})) AS recall
        FROM {curve}""")
